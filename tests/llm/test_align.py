"""Token alignment, against encoding and comparing whole texts one by one; all texts are made up."""

import hashlib
import os
import random
from collections import Counter

import numpy as np
import pytest

from queuetables.llm import align

FILES = [os.path.join(os.environ.get("TOKENIZER_DIR", ""), f) for f in ("byte_bpe_50k.json", "piece_bpe_32k.model")]
TEXTS = [
    None, "", " ", "\n", " a", "a ", "a  b", "a\n b", "a \n\n  b  ", "a\r\n b", "it's  'S\n's", "▁", "a▁b", "\x00", "\x1c a \x1d", "é  a",
    "🙂 🙂", "<|endoftext|> <s> </s><unk> <0x41>", "the cat and the hat", "the cat and the hat", "word " * 3_000, "x" * 5_000,
]


def expected(texts):
    known = align.aligner(*FILES)
    rows, links, per_doc = [], Counter(), []
    for text in texts:
        spaced = f" {text or ''}".encode()
        a = known.a.encode(f" {text}", add_special_tokens=False).ids if text else []
        b = known.b.encode(text) if text else []
        if b"".join(known.a_bytes[i] for i in a) != spaced or b"".join(known.b_bytes[i] for i in b) != spaced:
            a, b = [], []
        ends_a = dict(zip(np.cumsum([len(known.a_bytes[i]) for i in a]).tolist(), range(1, len(a) + 1)))
        ends_b = dict(zip(np.cumsum([len(known.b_bytes[i]) for i in b]).tolist(), range(1, len(b) + 1)))
        ends = [(0, 0), *((ends_a[e], ends_b[e]) for e in sorted(ends_a.keys() & ends_b.keys()))]
        groups = [",".join(map(str, a[p:q])) + "|" + ",".join(map(str, b[r:s])) for (p, r), (q, s) in zip(ends, ends[1:])]
        linked = [(a[p - 1], b[r - 1]) for p, r in ends[1:]]
        links.update(linked)
        per_doc.append(linked)
        rows.append((len(a), len(b), len(groups), len(linked), hashlib.sha256(";".join(groups).encode()).hexdigest() if groups else ""))
    most = Counter()
    for (_, b), n in links.items():
        most[b] = max(most[b], n)
    return [
        (k, *row[:4], sum(links[p] == most[p[1]] for p in linked), sum(links[p] for p in linked), row[4])
        for k, (row, linked) in enumerate(zip(rows, per_doc))
    ]


@pytest.mark.parametrize("chunk_links", [align.CHUNK_LINKS, 0])
def test_equals_whole_texts(spark, monkeypatch, chunk_links):
    monkeypatch.setattr(align, "CHUNK_LINKS", chunk_links)
    rng = random.Random(2)
    texts = TEXTS + ["".join(rng.choices(" \n\tab's1.é", k=rng.randint(1, 30))) for _ in range(900)]
    docs = spark.createDataFrame([(k, t, "x") for k, t in enumerate(texts)], "doc_id long, text string, pair string").repartition(3)
    got = align.align_tokens(docs, *FILES).orderBy("doc_id").collect()
    assert [tuple(r) for r in got] == expected(texts)


def test_pair_counts(spark):
    docs = spark.createDataFrame([(1, "a a a"), (2, "a"), (3, "b")], "doc_id long, text string")
    known = align.aligner(*FILES)
    pairs = align.pair_counts(align.index_links(docs, *FILES), len(known.b_bytes)).collect()
    named = {(known.a_bytes[r.a_id], known.b_bytes[r.b_id]): (r.documents, r.links, r.best) for r in pairs}
    assert named == {(b" a", b" a"): (2, 4, True), (b" b", b" b"): (1, 1, True)}


def test_bitmaps():
    rng = np.random.default_rng(1)
    sets = [np.sort(rng.choice(align.CHUNK_DOCS, n, replace=False)) for n in (0, 1, 4_095, 4_096, 30_000)]
    for a in sets:
        assert align.documents_in(align.bitmap(a)).tolist() == a.tolist()
        assert align.bit_count(align.bitmap(a)) == len(a)
        for b in sets:
            assert align.documents_in(align.merged(align.bitmap(a), align.bitmap(b))).tolist() == np.union1d(a, b).tolist()


def test_no_documents(spark):
    assert align.align_tokens(spark.createDataFrame([], "doc_id long, text string"), *FILES).collect() == []
