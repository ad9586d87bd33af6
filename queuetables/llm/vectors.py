"""Near-duplicate embeddings by cosine similarity.

The signs of a vector's products with random hyperplanes name its bucket in each of
several hash tables; vectors that share a bucket are compared exactly, in double precision.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, FloatType

from queuetables.llm.common import sorted_groups, stored
from queuetables.llm.components import connected_components

TABLES, BITS = 32, 12  # two vectors with cosine 0.9 share no bucket once in 220 times
BLOCK = 2_048  # vectors of a bucket that one task holds of each side


def finite_vector(column: str) -> Column:
    """Whether a vector is there, has components, and all of them are finite numbers."""
    sound = F.forall(column, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce((F.size(column) > 0) & sound, F.lit(False))


def matrix(column: pa.ChunkedArray | pa.Array) -> np.ndarray:
    """Rows of a column of equally long vectors."""
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return column.flatten().to_numpy(zero_copy_only=False).astype(float, copy=False).reshape(len(column), -1)


def _buckets(batches: Iterator[pa.RecordBatch], seed: int) -> Iterator[pa.RecordBatch]:
    """A row for each vector and table, with the vector's buckets in all tables."""
    planes: dict[int, np.ndarray] = {}
    for batch in batches:
        lengths = np.asarray(batch.column("vector").value_lengths())
        for size in np.unique(lengths):
            part = batch.filter(pa.array(lengths == size))
            x = matrix(part.column("vector"))
            if size not in planes:
                planes[size] = np.random.default_rng([seed, size]).standard_normal((size, TABLES * BITS))
            signs = (x @ planes[size] > 0).reshape(len(x), TABLES, BITS)
            codes = (signs @ (1 << np.arange(BITS))).astype(np.int16)
            packed = pa.array([c.tobytes() for c in codes], pa.binary())
            for t in range(TABLES):
                bucket = (codes[:, t].astype(np.int64) * TABLES + t) * 2**20 + size
                yield pa.RecordBatch.from_arrays(
                    [pa.array(bucket), *(part.column(c) for c in ("id", "copies", "vector")), packed],
                    names=["bucket", "id", "copies", "vector", "codes"],
                )


def _forest(linked: np.ndarray) -> list[tuple[int, int]]:
    """(row, column) pairs of ``linked`` that connect all rows and columns it connects."""
    rows, columns = linked.any(axis=1), linked.any(axis=0)
    out = []
    while rows.any():
        reached = np.array([int(np.argmax(rows))])
        rows[reached] = False
        while len(reached):
            new = np.flatnonzero(linked[reached].any(axis=0) & columns)
            columns[new] = False
            out += [(int(reached[np.argmax(linked[reached, c])]), int(c)) for c in new]
            if not len(new):
                break
            more = np.flatnonzero(linked[:, new].any(axis=1) & rows)
            rows[more] = False
            out += [(int(r), int(new[np.argmax(linked[r, new])])) for r in more]
            reached = more
    return out


def _compare(batches: Iterator[pa.RecordBatch], cosine: float) -> Iterator[pa.RecordBatch]:
    """Links counted in this bucket, and edges that connect what it links.

    A pair is counted in the first table in which the two share a bucket.
    """
    for group in sorted_groups(batches, ["bucket", "side_a", "side_b"]):
        if group.num_rows < 2:
            continue
        table = group.column("bucket")[0].as_py() // 2**20 % TABLES
        ids, copies = group.column("id").to_numpy(), group.column("copies").to_numpy()
        x = matrix(group.column("vector"))
        x = x / np.abs(x).max(axis=1, keepdims=True)
        x /= np.sqrt(np.einsum("ij,ij->i", x, x))[:, None]
        codes = np.frombuffer(b"".join(group.column("codes").to_pylist()), np.int16).reshape(len(ids), TABLES)
        side = group.column("side").to_numpy()
        same = group.column("side_a")[0] == group.column("side_b")[0]
        left = np.arange(len(ids)) if same else np.flatnonzero(side == side.min())
        right = left if same else np.flatnonzero(side != side.min())
        if not len(right):
            continue
        linked = x[left] @ x[right].T >= cosine
        if same:
            np.fill_diagonal(linked, False)
        if not linked.any():
            continue
        edges = _forest(linked | np.eye(len(left), dtype=bool) if same else linked)
        fresh = linked
        for t in range(table):
            fresh = fresh & (codes[left, t][:, None] != codes[right, t])
        count = np.zeros(len(ids), np.int64)
        count[left] += fresh @ copies[right]
        if not same:
            count[right] += copies[left] @ fresh
        a = np.array([ids[left[r]] for r, _ in edges], np.int64)
        b = np.array([ids[right[c]] for _, c in edges], np.int64)
        some, other = count > 0, a != b
        n, m = int(some.sum()), int(other.sum())
        yield pa.RecordBatch.from_arrays(
            [
                pa.array(np.concatenate([ids[some], a[other]])),
                pa.array(np.concatenate([np.zeros(n, np.int64), b[other]]), mask=np.arange(n + m) < n),
                pa.array(np.concatenate([count[some], np.zeros(m, np.int64)])),
            ],
            names=["a", "b", "links"],
        )


def similar_vectors(vectors: DataFrame, cosine: float = 0.9, seed: int = 11) -> DataFrame:
    """Link vectors whose cosine similarity is at least ``cosine``.

    ``vectors`` needs ``vec_id`` (integer) and ``embedding`` (array of numbers); other columns
    are ignored. Returns one row per input row: ``vec_id``, ``n_links`` (other rows linked
    directly), ``component_id`` (smallest vec_id reachable over links, itself included) and
    ``kept`` (it is that smallest one).

    Null, empty and all-zero vectors, and those that hold null, NaN or an infinity, are linked
    with nothing; neither are vectors of different length with each other. Equal vectors are
    compared once and count as often as they occur. Rows without a vec_id link with nothing.
    """
    # single-precision vectors travel as such and are compared in double precision
    kind = "array<float>" if vectors.schema["embedding"].dataType == ArrayType(FloatType()) else "array<double>"
    rows = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("embedding").cast(kind).alias("vector"))
    usable = finite_vector("vector") & F.exists("vector", lambda x: x != 0) & F.col("vec_id").isNotNull()
    # + 0.0 turns a negative zero into zero, so that equal vectors have equal hashes
    plain = F.transform("vector", lambda x: x.cast("double") + F.lit(0.0))
    rows = rows.withColumn("set_a", F.when(usable, F.xxhash64(plain))).withColumn("set_b", F.when(usable, F.xxhash64(F.lit(1), plain)))
    keyed = stored(rows.select("vec_id", "set_a", "set_b"), "vectors")
    same = keyed.where("set_a is not null").groupBy("set_a", "set_b")
    same = stored(same.agg(F.min("vec_id").alias("id"), F.count("*").alias("copies")), "distinct-vectors")

    distinct = rows.where("set_a is not null").drop("set_a", "set_b").join(same, F.col("vec_id") == F.col("id"))
    distinct = distinct.select("id", "copies", "vector").repartition("id")
    placed = distinct.mapInArrow(
        partial(_buckets, seed=seed), f"bucket long, id long, copies long, vector {kind}, codes binary"
    )
    placed = stored(placed, "buckets")
    sizes = placed.groupBy("bucket").count().where("count > 1")
    sizes = sizes.select("bucket", F.ceil(F.col("count") / BLOCK).cast("int").alias("blocks"))
    placed = placed.join(sizes, "bucket").withColumn("side", F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int"))
    placed = placed.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    placed = placed.withColumn("side_a", F.least("side", "other")).withColumn("side_b", F.greatest("side", "other"))
    keys = ["bucket", "side_a", "side_b"]
    placed = placed.select(*keys, "side", "id", "copies", "vector", "codes")
    found = placed.repartition(*keys).sortWithinPartitions(*keys).mapInArrow(
        partial(_compare, cosine=cosine), "a long, b long, links long"
    )
    found = stored(found, "links")
    counts = found.where("b is null").groupBy("a").agg(F.sum("links").alias("links"))
    reached = connected_components(found.where("b is not null").select("a", "b"))

    groups = same.join(counts, F.col("id") == F.col("a"), "left").join(reached, F.col("id") == F.col("node"), "left")
    groups = groups.select(
        "set_a",
        "set_b",
        (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("links"),
        F.coalesce("component", "id").alias("component"),
    )
    out = keyed.join(groups, ["set_a", "set_b"], "left").select(
        "vec_id", F.coalesce("links", F.lit(0)).alias("n_links"), F.coalesce("component", "vec_id").alias("component_id")
    )
    return out.withColumn("kept", F.coalesce(F.col("vec_id") == F.col("component_id"), F.lit(True)))
