"""Operators on embeddings and the component search, against brute force on rows made up here."""

import math
import random
import tracemalloc

import numpy as np
import pyarrow as pa
import pytest

from queuetables.llm import topk, vectors
from queuetables.llm.components import connected_components

NAN, INF = math.nan, math.inf
ODD = [None, [], [0.0, 0.0], [NAN, 1.0], [INF, 1.0], [None, 1.0], [1.0, 2.0, 3.0], [-0.0] * 8, [1e-300] * 8]


def embeddings(spark, rows):
    """Vectors with ids from 0, and columns that operators use inside."""
    data = [(k, None if v is None else [None if x is None else float(x) for x in v], "x", 1) for k, v in enumerate(rows)]
    return spark.createDataFrame(data, "vec_id long, embedding array<double>, vector string, id int")


def clustered(rng, n):
    centres = rng.normal(size=(6, 8))
    near = [centres[k % 6] + rng.normal(scale=0.12, size=8) for k in range(n)]
    return [*near, *near[:20], *(2.0 * x for x in near[:5]), *rng.normal(size=(n // 2, 8))]


@pytest.mark.parametrize("block", [2048, 10])
def test_links_and_groups_equal_all_pairs(spark, monkeypatch, block):
    monkeypatch.setattr(vectors, "BLOCK", block)
    rows = [*ODD, *clustered(np.random.default_rng(1), 90)]
    got = vectors.similar_vectors(embeddings(spark, rows), 0.95).orderBy("vec_id").collect()
    usable = {k: np.array(v) / np.linalg.norm(v) for k, v in enumerate(rows) if k > 8}
    links = {k: {j for j, y in usable.items() if j != k and x @ y >= 0.95} for k, x in usable.items()}
    group = {k: k for k in range(len(rows))}
    for k in sorted(links):
        for j in links[k]:
            old, new = max(group[k], group[j]), min(group[k], group[j])
            group = {i: new if g == old else g for i, g in group.items()}
    missed = sum(len(links.get(r.vec_id, ())) - r.n_links for r in got)
    assert 0 <= missed <= 0.01 * sum(map(len, links.values()))
    assert [(r.vec_id, r.component_id, r.kept) for r in got] == [(k, g, k == g) for k, g in sorted(group.items())]


@pytest.mark.parametrize("slab_bytes", [32_000_000, 4_000])
def test_top_inner_products_equal_all_pairs(spark, monkeypatch, slab_bytes):
    monkeypatch.setattr(topk, "SLAB_BYTES", slab_bytes)
    rng = np.random.default_rng(2)
    rows = [*ODD, *clustered(rng, 90), *(30 * x for x in rng.normal(size=(4, 8)))]
    got = topk.top_inner_products(embeddings(spark, rows), "vec_id % 10 = 0", k=5).collect()
    usable = {k: list(v) for k, v in enumerate(rows) if k in (2, 6, 7, 8) or k >= len(ODD)}
    whole = {k: [math.floor(256 * x) for x in v] for k, v in usable.items()}
    expected = []
    for q, x in whole.items():
        if q % 10 == 0:
            scores = sorted((-sum(map(int.__mul__, x, y)), k) for k, y in whole.items() if k != q and len(x) == len(y))
            expected += [(q, n, k, -s) for n, (s, k) in enumerate(scores[:5], 1)]
    assert sorted(map(tuple, got)) == expected


def test_many_queries_of_a_task_are_compared_in_little_memory():
    rng = np.random.default_rng(4)
    n, size = 30_000, 64
    x = np.floor(rng.normal(scale=32, size=(n, size)))
    asks = np.arange(n) < 28_000  # the last 2,000 are candidates
    columns = {"size": np.full(n, size), "slab": np.zeros(n, int), "block": np.zeros(n, int), "asks": asks, "vec_id": np.arange(n)}
    table = pa.table({**columns, "vector": pa.array(list(x)), "found": np.full(n, -INF)})
    tracemalloc.start()
    got = pa.Table.from_batches(topk._search(iter(table.to_batches(10_000)), axes={size: np.eye(size)}, k=5))
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 250e6
    expected = -np.sort(-(x[:28_000] @ x[28_000:].T), axis=1)[:, :5]
    scores = got.sort_by([("query_id", "ascending"), ("score", "descending")]).column("score").to_numpy()
    assert (scores.reshape(-1, 5) == expected).all()


def test_huge_products_end_at_the_largest_long(spark):
    got = topk.top_inner_products(embeddings(spark, [[1e15, 1e15]] * 2), "vec_id = 0").collect()
    assert [tuple(r) for r in got] == [(0, 1, 1, 2**63 - 1)]


def test_no_vectors(spark):
    none = embeddings(spark, [[1.0]]).limit(0)
    assert vectors.similar_vectors(none).collect() == []
    assert topk.top_inner_products(none, "true").collect() == []


def test_components_of_chains_and_stars(spark):
    rng = random.Random(3)
    names = rng.sample(range(10_000), 300)
    edges = [(names[k], names[k + 1]) for k in range(99)] + [(names[100], n) for n in names[101:200]]
    edges += [(names[k], names[k]) for k in range(200, 210)] + [(None, 5), (names[5], names[90])]
    rng.shuffle(edges)
    got = {tuple(r) for r in connected_components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert got == {(n, min(part)) for part in (names[:100], names[100:200]) for n in part}
