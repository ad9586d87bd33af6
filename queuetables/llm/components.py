"""Connected components of a graph kept as a table of edges, by alternating stars.

Each round first links every node's larger neighbours to its smallest neighbour (large
star), then every node and its smaller neighbours to the smallest of them (small star).
The number of edges never grows, and after O(log n) rounds or so every node points at the
smallest node of its component. Each round is written to shared storage, so a lost
executor costs at most one round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from queuetables.llm.common import stored


def _relinked(pairs: DataFrame, only_larger: bool) -> DataFrame:
    """Link the neighbours ``v`` of each ``u`` to the smallest of ``u`` and its neighbours."""
    least = pairs.groupBy("u").agg(F.min("v").alias("m")).select(F.col("u").alias("w"), F.least("u", "m").alias("m"))
    joined = pairs.join(least, F.col("u") == F.col("w"))
    if only_larger:
        return joined.where("v > u").select(F.col("v").alias("a"), F.col("m").alias("b"))
    ends = joined.where("v <> m").select(F.col("v").alias("a"), F.col("m").alias("b"))
    return ends.union(least.select(F.col("w").alias("a"), F.col("m").alias("b")))


def _only_stars(edges: DataFrame) -> bool:
    """Whether every node either has one edge down to its star's centre or is a centre."""
    ends = edges.select(F.col("a").alias("node"), F.lit(1).alias("down"), F.lit(0).alias("up"))
    ends = ends.union(edges.select("b", F.lit(0), F.lit(1)))
    ends = ends.groupBy("node").agg(F.sum("down").alias("down"), F.max("up").alias("up"))
    return not ends.agg(F.max(F.col("down") + F.when(F.col("down") > 0, F.col("up")).otherwise(0)) > 1).first()[0]


def connected_components(edges: DataFrame) -> DataFrame:
    """``node`` and ``component`` (its smallest reachable node) of nodes that have an edge.

    ``edges``: two integer columns ``a`` and ``b``, in any direction and with repeats.
    Rows with a null end and edges of a node to itself count for nothing; a component's
    smallest node is returned too.
    """
    clean = edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    now = stored(clean, "edges")
    while not _only_stars(now):
        both = now.select(F.col("a").alias("u"), F.col("b").alias("v"))
        both = both.union(now.select(F.col("b").alias("u"), F.col("a").alias("v")))
        large = _relinked(both, True).distinct().select(F.col("a").alias("u"), F.col("b").alias("v"))
        now = stored(_relinked(large, False).distinct(), "edges")
    roots = now.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return now.select(F.col("a").alias("node"), F.col("b").alias("component")).union(roots)
