"""Removal of repeated lines, against plain Python on texts made up here."""

import random

import pytest

from queuetables.llm import lines

LINES = ["Terms of use and privacy", " terms of use AND privacy\t", "short", "", "é" * 19, "é" * 20, "É" * 20, "\x0b\x0c" + "x" * 20, "y" * 50_000]


def expected(texts, least_docs):
    key = lambda line: "".join(c.lower() if "A" <= c <= "Z" else c for c in line.strip(" \t\n\x0b\x0c\r"))
    held = {}
    for k, text in enumerate(texts):
        for line in (text or "").split("\n"):
            held.setdefault(key(line), set()).add(k)
    out = []
    for k, text in enumerate(texts):
        all_lines = (text or "").split("\n")
        gone = lambda line: len(key(line)) >= 20 and len(held[key(line)]) >= least_docs and max(held[key(line)]) != k
        kept = [line for line in all_lines if not gone(line)]
        out.append((k, "\n".join(kept), len(all_lines), len(all_lines) - len(kept)))
    return out


@pytest.mark.parametrize("least_docs", [2, 3])
@pytest.mark.parametrize("frequent", [1_000, 10])
def test_equals_plain_python(spark, monkeypatch, least_docs, frequent):
    monkeypatch.setattr(lines, "FREQUENT", frequent)
    rng = random.Random(least_docs)
    pool = LINES + [f"a line that some documents share {k}" for k in range(40)]
    texts = [None, "", "\n", *("\n".join(rng.choices(pool, k=rng.randint(1, 9))) for _ in range(150))]
    docs = spark.createDataFrame([(k, t, "x") for k, t in enumerate(texts)], "doc_id long, text string, line string").repartition(5)
    got = lines.drop_repeated_lines(docs, 20, least_docs, batches=5).orderBy("doc_id").collect()
    assert [tuple(r) for r in got] == expected(texts, least_docs)


def test_rows_without_or_with_the_same_id(spark):
    line = "the same line in every row"
    docs = spark.createDataFrame([(None, line), (None, line), (7, line), (7, line)], "doc_id long, text string")
    got = sorted((r.doc_id or 0, r.text, r.n_dropped) for r in lines.drop_repeated_lines(docs).collect())
    assert got == [(0, "", 1), (0, "", 1), (7, line, 0), (7, line, 0)]


def test_no_documents(spark):
    assert lines.drop_repeated_lines(spark.createDataFrame([], "doc_id long, text string")).collect() == []


def test_levels_stay_few(spark):
    known = lines.LineRuns(spark)
    for k in range(7):
        known.add(spark.createDataFrame([(k, f"{k}".encode()), (k, b"all")], "doc long, line binary"))
    assert len(known.runs()) <= 4
    assert sorted((bytes(r.line), r.keeper, r.docs) for r in known.common(1).collect()) == sorted(
        [(b"all", 0, 7), *((f"{k}".encode(), k, 1) for k in range(7))]
    )
    known.close()
