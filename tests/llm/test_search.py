"""Ranked search, against scoring every pair in plain Python on texts made up here."""

import math
import random
import re
from collections import Counter

import pytest

from queuetables.llm import search

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def lowered(text):
    return "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")


def expected(texts, items, k):
    docs = [Counter(TERM.findall(lowered(t))) for t in texts]
    n_docs, n_terms = sum(map(bool, docs)), sum(sum(d.values()) for d in docs)
    out = []
    for item, text in items:
        scores = []
        for doc, counts in enumerate(docs):
            size, score = sum(counts.values()), 0
            for term in set(TERM.findall(lowered(text))) & set(counts):
                weight = math.floor(1000 * math.log((2 * n_docs + 2) / (2 * sum(term in d for d in docs) + 1)))
                score += weight * (1_000_000_000 * counts[term] // (1000 * counts[term] + 20 * (50 + 50 * size * n_docs // n_terms)))
            if score:
                scores.append((-score, doc))
        out += [(item, rank, doc, -score) for rank, (score, doc) in enumerate(sorted(scores)[:k], 1)]
    return sorted(out)


def run(spark, texts, items, k):
    docs = spark.createDataFrame([(n, t, "x") for n, t in enumerate(texts)], "doc_id long, text string, item string").repartition(3)
    asked = spark.createDataFrame([(i, t, 1) for i, t in items], "item_id long, text string, doc int")
    return sorted(tuple(r) for r in search.search_documents(docs, asked, k).collect())


@pytest.mark.parametrize("block_items", [500, 4])
def test_equals_all_pairs(spark, monkeypatch, block_items):
    monkeypatch.setattr(search, "BLOCK_ITEMS", block_items)
    monkeypatch.setattr(search, "CELLS", 4_000)
    monkeypatch.setattr(search, "FIRST", 3)
    rng = random.Random(5)
    words = ["Été", "été", "a1", "B", "c_d", "e-f", "日本", "🙂", *(f"w{k}" for k in range(60))]
    prose = lambda n: " ".join(words[min(int(rng.expovariate(0.08)), len(words) - 1)] for _ in range(n))
    texts = [None, "", "...", "w1", "w1", "w2 " * 5_000, *(prose(rng.randint(1, 60)) for _ in range(200))]
    items = [(n, prose(rng.randint(1, 12))) for n in range(20)] + [(20, None), (21, "..."), (22, "nowhere")]
    assert run(spark, texts, items, 7) == expected(texts, items, 7)


def test_items_that_share_an_id_are_one(spark):
    texts = ["one two", "two", "three"]
    once = run(spark, texts, [(1, "one two three")], 5)
    assert run(spark, texts, [(1, "one two"), (1, "one two"), (1, "three")], 5) == once


def test_nothing_to_search(spark):
    assert run(spark, ["a"], [], 5) == []
    assert run(spark, [], [(1, "a")], 5) == []
    assert run(spark, [None, "-"], [(1, "a")], 5) == []
