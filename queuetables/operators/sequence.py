"""Order-dependent operators that stay parallel when one key holds a large share of rows.

A plain ``lag() OVER (PARTITION BY key ORDER BY t)`` sends every row of a key to one
task. :func:`with_previous` splits each key's sequence into blocks of the ordering
value, takes ``lag`` inside each (key, block), and links the first row of a block to
the last row of the key's previous non-empty block through a table with one row per
(key, block). A hot key then spreads over as many tasks as it has blocks.

:func:`nearest_rank_percentiles` computes exact percentiles (the smallest value with at
least p% of values at or below it) by a global range-partitioned sort, so a group that
holds a third of the rows is still split across tasks; it never gathers a group's
values in one place.
"""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from queuetables.sources.tables import checkpoint


def with_previous(
    df: DataFrame,
    keys: Sequence[str],
    order: str,
    block: Column,
    carry: Sequence[str],
    prefix: str = "prev_",
) -> DataFrame:
    """Add ``prefix + c`` for each ``c`` in ``carry``: its value on the previous row.

    Rows are ordered by ``order`` within ``keys``; ``order`` must be unique within a key.
    ``block`` is a coarse, order-preserving bucket of ``order`` (for example the day of a
    timestamp, or a tag divided by a million). The first row of a key has nulls.
    """
    keys = list(keys)
    cols = list(dict.fromkeys([order, *carry]))
    df = df.withColumn("_block", block)
    w_in = Window.partitionBy(*keys, "_block").orderBy(order)
    inner = df.withColumns({f"_lag_{c}": F.lag(c).over(w_in) for c in cols})
    inner = inner.withColumn("_first_in_block", F.row_number().over(w_in) == 1)

    last = df.groupBy(*keys, "_block").agg(F.max_by(F.struct(*cols), F.col(order)).alias("_last"))
    w_blocks = Window.partitionBy(*keys).orderBy("_block")
    links = last.withColumn("_prev_last", F.lag("_last").over(w_blocks)).select(*keys, "_block", "_prev_last")

    joined = inner.join(links, [*keys, "_block"], "left")
    out = joined.withColumns(
        {
            f"{prefix}{c}": F.when(F.col("_first_in_block"), F.col("_prev_last").getField(c)).otherwise(
                F.col(f"_lag_{c}")
            )
            for c in cols
        }
    )
    drop = ["_block", "_first_in_block", "_prev_last", *[f"_lag_{c}" for c in cols]]
    if order not in carry:
        drop.append(f"{prefix}{order}")
    return out.drop(*drop)


def nearest_rank_percentiles(
    df: DataFrame,
    group: str,
    value: str,
    percents: Sequence[int],
    partitions: int | None = None,
) -> DataFrame:
    """Exact percentiles per group: for each p, the value at rank ceil(p * n / 100).

    Returns one row per group with ``n`` and one column ``p<p>`` per percent, plus
    ``max``. Works by sorting all values globally (range partitioning splits large
    groups across tasks), numbering rows inside each sorted partition, and offsetting
    by the row counts of earlier partitions - a table with one row per partition. The
    numbered rows are checkpointed under ``spark.checkpoint.dir`` and read three times.
    """
    spark = df.sparkSession
    n_parts = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    vals = df.select(F.col(group).alias("g"), F.col(value).cast("double").alias("v")).where(F.col("v").isNotNull())
    ordered = vals.repartitionByRange(n_parts, "g", "v").sortWithinPartitions("g", "v")
    ids = ordered.withColumns({"_pid": F.spark_partition_id(), "_mid": F.monotonically_increasing_id()})
    ids = ids.withColumn("_local", F.col("_mid") - (F.col("_pid").cast("bigint") * F.lit(1 << 33)))
    # Materialize the numbered rows once: they are used three times below, and the
    # numbering must be the same in each use.
    ids = checkpoint(ids.select("g", "v", "_pid", "_local"))
    sizes = ids.groupBy("_pid").agg(F.count(F.lit(1)).alias("_size"))
    w_all = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.withColumn("_offset", F.coalesce(F.sum("_size").over(w_all), F.lit(0))).select("_pid", "_offset")
    ranked = ids.join(F.broadcast(offsets), "_pid").withColumn("_global", F.col("_offset") + F.col("_local"))
    bounds = ranked.groupBy("g").agg(
        F.min("_global").alias("_start"), F.count(F.lit(1)).alias("n"), F.max("v").alias("max")
    )
    targets = bounds.select(
        "g", "_start", "n", "max",
        F.explode(
            F.array(
                *[
                    F.struct(F.lit(p).alias("p"), ((F.lit(p) * F.col("n") + 99) / 100).cast("bigint").alias("k"))
                    for p in percents
                ]
            )
        ).alias("t"),
    ).select("g", "n", "max", F.col("t.p").alias("p"), (F.col("_start") + F.col("t.k") - 1).alias("_global"))
    picked = ranked.select("g", "_global", "v").join(targets, ["g", "_global"])
    wide = picked.groupBy("g", "n", "max").pivot("p", list(percents)).agg(F.first("v"))
    return wide.select(
        F.col("g").alias(group), "n", *[F.col(str(p)).alias(f"p{p}") for p in percents], "max"
    )


def trailing_mean(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    block: Column,
    value: Column,
    preceding: int,
    out: str = "trailing_mean",
) -> DataFrame:
    """Add ``out``: the mean of non-null ``value`` over each row and up to ``preceding``
    rows before it, in ``order`` within ``keys``.

    Windows run per (key, block) only. Each block borrows the ``preceding`` rows before it
    from a table of block tails (the last ``preceding`` rows of every block, taken with a
    map-side group limit), joined on exact positions, so no task ever holds a whole key.
    ``order`` must order rows uniquely within a key and ``block`` must follow it.
    """
    keys, order = list(keys), list(order)
    rows = df.withColumns({"_block": block, "_v": value, "_own": F.lit(True)})
    desc = Window.partitionBy(*keys, "_block").orderBy(*[F.col(c).desc() for c in order])
    tails = rows.withColumn("_r", F.row_number().over(desc)).where(F.col("_r") <= preceding).drop("_r")
    tails = tails.withColumn("_tpos", F.row_number().over(Window.partitionBy(*keys).orderBy(*order)))
    starts = tails.groupBy(*keys, "_block").agg(F.min("_tpos").alias("_start"))
    serve = tails.select(
        *keys, *order, "_v", "_tpos", F.explode(F.sequence(F.lit(1), F.lit(preceding))).alias("_d")
    ).withColumn("_start", F.col("_tpos") + F.col("_d"))
    borrowed = serve.join(starts, [*keys, "_start"]).where(F.col("_start") - F.col("_tpos") <= preceding)
    context = borrowed.select(*keys, "_block", *order, "_v", F.lit(False).alias("_own"))
    both = rows.unionByName(context, allowMissingColumns=True)
    frame = Window.partitionBy(*keys, "_block").orderBy(*order).rowsBetween(-preceding, 0)
    means = both.withColumn(out, F.avg("_v").over(frame)).where("_own")
    return means.drop("_block", "_v", "_own")
