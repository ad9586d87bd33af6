"""Exact search for the largest inner products.

Candidates are visited from the longest vector to the shortest. All vectors are turned
into the principal axes of the candidates, so that a few leading components hold most of
a product; what the others can add is at most the product of the two remainders' lengths
(Cauchy-Schwarz). A candidate is dropped if partial sum and bound together stay below the
query's k-th best score so far. A task holds a block of queries and sees candidates pass by.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from queuetables.llm.common import sorted_groups, stored
from queuetables.llm.vectors import finite_vector, matrix

SLAB_BYTES = 32_000_000  # query vectors, in single precision, that one task holds
SLAB_SHARE = 32  # a slab of candidates has at least this part of SLAB_BYTES
QUERIES, CANDIDATES = 256, 8_192  # looked at together


def _moments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sums of x x^T over the rows of a partition, one row for each vector length and axis."""
    total: dict[int, np.ndarray] = {}
    for batch in batches:
        lengths = np.asarray(batch.column("vector").value_lengths())
        for size in np.unique(lengths):
            x = matrix(batch.column("vector").filter(pa.array(lengths == size)))
            total[size] = total.get(size, 0) + x.T @ x
    for size, m in total.items():
        yield pa.RecordBatch.from_arrays(
            [pa.array([size] * size, pa.int32()), pa.array(range(size), pa.int32()), pa.array(m.tolist(), pa.list_(pa.float64()))],
            names=["size", "axis", "row"],
        )


def principal_axes(vectors: DataFrame) -> dict[int, np.ndarray]:
    """For each vector length, the directions of most length first, as columns."""
    parts = vectors.select("vector").mapInArrow(_moments, "size int, axis int, row array<double>")
    sums = parts.select("size", "axis", F.posexplode("row").alias("other", "value"))
    sums = sums.groupBy("size", "axis", "other").agg(F.sum("value").alias("value")).toPandas()
    axes = {}
    for size, cells in sums.groupby("size"):
        m = np.zeros((size, size))
        m[cells["axis"], cells["other"]] = cells["value"]
        axes[int(size)] = np.linalg.svd((m + m.T) / 2)[0]
    return axes


def _products(a: np.ndarray, b: np.ndarray, exact: bool) -> np.ndarray:
    """Integer inner products of all rows of ``a`` and ``b``; those beyond 64 bits end at the largest long."""
    if exact:
        return a @ b.T
    whole = [[sum(int(x) * int(y) for x, y in zip(p, q)) for q in b.tolist()] for p in a.tolist()]
    return np.array([[max(-(2**63), min(2**63 - 1, v)) for v in row] for row in whole], np.int64)


class Search:
    """The ``k`` best of the candidates visited so far for each query, ties to the smaller id.

    ``found``: for each query a score that ``k`` other vectors reach, or minus infinity.
    """

    def __init__(self, queries: np.ndarray, ids: np.ndarray, found: np.ndarray, axes: np.ndarray, k: int):
        self.queries, self.ids, self.limit, self.k = queries, ids, found.astype(float), k
        self.axes, self.n_head = axes, max(1, axes.shape[1] // 4)
        self.lengths = np.sqrt(np.einsum("ij,ij->i", queries, queries, dtype=float))
        self.heads = self._heads(queries, self.lengths)
        # for each chunk of queries: query, candidate's id and score
        self.best = [np.empty((3, 0), np.int64)] * -(-len(ids) // QUERIES)

    def _heads(self, vectors: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Leading components and the length of the remainder: products of these are upper bounds."""
        head = vectors @ self.axes[:, : self.n_head]
        left = np.sqrt(np.maximum(0, lengths**2 - np.einsum("ij,ij->i", head, head)))
        return np.column_stack([head, left])

    def visit(self, vectors: np.ndarray, ids: np.ndarray) -> None:
        lengths = np.sqrt(np.einsum("ij,ij->i", vectors, vectors))
        largest = self.lengths.max() * lengths.max()
        exact = largest < 2**53
        # whole numbers below 2**24 are exact in single precision
        kind = np.float32 if largest < 2**24 else float
        heads, vectors = self._heads(vectors, lengths).astype(kind), vectors.astype(kind)
        reach = self.lengths * lengths.max()
        rounding = 1e-5 * (1 + reach)
        for chunk in range(len(self.best)):
            rows = np.arange(chunk * QUERIES, min(len(self.ids), (chunk + 1) * QUERIES))
            rows = rows[reach[rows] + rounding[rows] >= self.limit[rows]]
            if len(rows):
                self._compare(chunk, rows, rounding[rows], vectors, heads, ids, exact)

    def _compare(self, chunk: int, rows: np.ndarray, rounding: np.ndarray, vectors: np.ndarray, heads: np.ndarray, ids: np.ndarray, exact: bool) -> None:
        limit = self.limit[rows]
        may = self.heads[rows].astype(heads.dtype) @ heads.T >= (limit - rounding).astype(heads.dtype)[:, None]
        some = np.count_nonzero(may)
        if not some:
            return
        queries = self.queries[rows].astype(vectors.dtype)
        if exact and some * 16 < may.size:
            i, j = np.nonzero(may)
            score = np.einsum("ij,ij->i", queries[i], vectors[j])
        else:
            products = _products(queries, vectors, exact)
            if len(ids) > self.k and np.isinf(limit).any():
                # a first limit, from candidates other than the query itself
                others = np.where(self.ids[rows, None] == ids, -np.inf, products)
                limit = np.maximum(limit, np.partition(others, -self.k, axis=1)[:, -self.k])
            i, j = np.nonzero(may & (products >= limit[:, None]))
            score = products[i, j]
        keep = (score >= limit[i]) & (self.ids[rows[i]] != ids[j])
        if not keep.any():
            return
        new = np.stack([rows[i[keep]], ids[j[keep]], score[keep].astype(np.int64)])
        both = np.concatenate([self.best[chunk], new], axis=1)
        both = both[:, np.lexsort((both[1], ~both[2], both[0]))]
        rank = np.arange(both.shape[1]) - np.searchsorted(both[0], both[0])
        self.best[chunk] = both[:, rank < self.k]
        last = both[:, rank == self.k - 1]
        self.limit[last[0]] = np.maximum(self.limit[last[0]], last[2])

    def result(self) -> pa.RecordBatch:
        query, vec_id, score = np.concatenate(self.best, axis=1)
        return pa.RecordBatch.from_arrays([pa.array(self.ids[query]), pa.array(vec_id), pa.array(score)], names=["query_id", "vec_id", "score"])


def _search(batches: Iterator[pa.RecordBatch], axes: dict[int, np.ndarray], k: int) -> Iterator[pa.RecordBatch]:
    """Each group's queries come first, then its candidates, which are not held."""
    last, asked, search = None, [], None
    for batch in batches:
        for part in sorted_groups([batch], ["size", "slab", "block", "asks"]):
            key = tuple(part.column(c)[0].as_py() for c in ("size", "slab", "block"))
            if key != last:
                if search:
                    yield search.result()
                last, asked, search = key, [], None
            if part.column("asks")[0].as_py():
                asked.append(part.select(["vec_id", "found", "vector"]))
            elif asked:
                if not search:
                    queries = np.concatenate([matrix(t.column("vector")) for t in asked])
                    ids, found = (np.concatenate([t.column(c).to_numpy() for t in asked]) for c in ("vec_id", "found"))
                    search = Search(queries, ids, found, axes[key[0]], k)
                for at in range(0, part.num_rows, CANDIDATES):
                    some = part.slice(at, CANDIDATES)
                    search.visit(matrix(some.column("vector")), some.column("vec_id").to_numpy())
    if search:
        yield search.result()


def top_inner_products(vectors: DataFrame, is_query: str, k: int = 5, scale: int = 256) -> DataFrame:
    """Each query's ``k`` largest integer inner products with all other rows.

    ``vectors`` needs ``vec_id`` (integer) and ``embedding`` (array of numbers); other columns
    are ignored. ``is_query`` is an SQL condition on ``vec_id``. A component x counts as
    floor(scale * x). Returns ``query_id``, ``rank`` from 1, ``vec_id`` and ``score``, ties to
    the smaller vec_id; fewer rows where there are fewer candidates.

    Rows without a vec_id, null and empty vectors, and those that hold null, NaN or an
    infinity take no part. Vectors are compared with those of their own length. Rows that
    repeat a vec_id are separate candidates, but never match a query of that id.
    """
    rows = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("embedding").cast("array<double>").alias("vector"))
    rows = rows.where(finite_vector("vector") & F.col("vec_id").isNotNull())
    rows = rows.withColumn("vector", F.transform("vector", lambda x: F.floor(x * scale).cast("double")))
    rows = rows.withColumn("size", F.size("vector")).withColumn(
        "length", F.aggregate("vector", F.lit(0.0), lambda s, x: s + x * x)
    )
    axes = principal_axes(rows)
    asks = F.when(F.expr(is_query), F.col("size")).otherwise(0)
    largest = F.max(F.greatest(F.array_max("vector"), -F.array_min("vector")))
    total, n_queries, largest = rows.agg(F.coalesce(F.sum("size"), F.lit(0)), F.coalesce(F.sum(asks), F.lit(0)), largest).first()
    if (largest or 0) < 2**15:
        rows = rows.withColumn("vector", F.col("vector").cast("array<short>"))
    blocks = max(1, -(-n_queries * 4 // SLAB_BYTES))
    # Every slab gets all queries, so few slabs where queries are many; eight at least, to share the work
    slabs = max(1, min(-(-total * 4 * SLAB_SHARE // SLAB_BYTES), max(8, total // max(1, n_queries))))
    # slabs of about the same size, the longest vectors in the first; equal lengths may part
    ranged = rows.repartitionByRange(slabs, "size", F.desc("length"), "vec_id")
    ranged = stored(ranged.withColumn("slab", F.spark_partition_id()), "slabs")
    asked = ranged.where(is_query).withColumn("block", F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).cast("int"))
    per_slab = ranged.groupBy("size", "slab").agg(F.max("length").alias("longest"))
    first = per_slab.groupBy("size").agg(F.min("slab").alias("slab"))
    keys = ["size", "slab", "block"]
    columns = [*keys, "asks", "vec_id", "vector", "found", "length"]

    def searched(slabs_asked: DataFrame, candidates: DataFrame) -> DataFrame:
        """``slabs_asked``: query rows with the slab to search and the score to beat."""
        held = candidates.withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))
        held = held.withColumn("asks", F.lit(False)).withColumn("found", F.lit(None).cast("double"))
        both = slabs_asked.withColumn("asks", F.lit(True)).select(columns).union(held.select(columns))
        both = both.repartition(2 * slabs * blocks, *keys).sortWithinPartitions(*keys, F.desc("asks"), F.desc("length"))
        return both.drop("length").mapInArrow(partial(_search, axes=axes, k=k), "query_id long, vec_id long, score long")

    start = asked.drop("slab").join(first, "size").withColumn("found", F.lit(float("-inf")))
    best = stored(searched(start, ranged.join(first, ["size", "slab"], "left_semi")), "longest")
    reached = best.groupBy("query_id").agg(F.min("score").alias("least"), F.count("*").alias("n"))
    found = F.when(F.col("n") >= k, F.col("least").cast("double")).otherwise(float("-inf"))
    later = asked.drop("slab").join(reached, F.col("vec_id") == F.col("query_id"), "left").withColumn("found", F.coalesce(found, F.lit(float("-inf"))))
    later = later.join(per_slab.join(first, ["size", "slab"], "left_anti"), "size")
    later = later.where("found = double('-infinity') or sqrt(length * longest) * 1.000001 >= found")
    best = best.union(searched(later, ranged.join(first, ["size", "slab"], "left_anti")))
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    best = best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return best.select("query_id", F.col("rank").cast("int").alias("rank"), "vec_id", "score")
