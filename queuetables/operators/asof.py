"""As-of join: each row with the latest row of another table at or before its time.

A window over all rows of a key would put a frequent key into one task. Here each key's
rows are split into blocks of time. A block is searched by itself, and where it holds no match, the
latest one of the key's earlier blocks counts, from a table with one row for each key and block.
"""

from __future__ import annotations

from typing import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window


def _day(time: Column) -> Column:
    return F.to_date(time)


def as_of_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    time: str,
    right_time: str,
    carry: Sequence[str],
    block: Callable[[Column], Column] = _day,
) -> DataFrame:
    """``left`` with ``carry`` and ``right_time`` of the latest ``right`` row whose time isn't after ``time``.

    Both tables have the columns ``keys``. Of rows with equal times, the one with the greatest ``carry`` counts,
    compared column by column, null least. Without a match, and for null keys or times, the new
    columns are null. ``block`` maps a time to a coarse value of the same order; its spans should be short
    enough for one task to hold a key's rows in one. Names of the new columns must not occur in ``left``.
    """
    keys = list(keys)
    known = right.dropna(subset=[*keys, right_time])
    known = known.select(*keys, F.col(right_time).alias("_time"), F.struct(right_time, *carry).alias("_match"))
    rows = left.select(*keys, F.col(time).alias("_time"), F.struct("*").alias("_row"))
    both = rows.unionByName(known, allowMissingColumns=True).withColumn("_block", block(F.col("_time")))
    # a range frame takes in rows of equal time, whichever table they come from
    so_far = Window.partitionBy(*keys, "_block").orderBy("_time").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    found = both.withColumn("_found", F.max("_match").over(so_far)).where(F.col("_row").isNotNull())

    before = Window.partitionBy(*keys).orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = both.groupBy(*keys, "_block").agg(F.max("_match").alias("_latest"))
    blocks = blocks.select(*keys, "_block", F.max("_latest").over(before).alias("_earlier")).where(F.col("_earlier").isNotNull())
    found = found.join(blocks, [*keys, "_block"], "left").withColumn("_found", F.coalesce("_found", "_earlier"))
    return found.select("_row.*", *[F.col("_found").getField(c).alias(c) for c in (*carry, right_time)])
