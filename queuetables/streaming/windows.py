"""Event-time windows of a stream that can always go on later.

A window's row is written once, after the watermark has passed its end. Until then the window
lives in the stream's state. Reading both gives every window so far, without closing one early:
when more data lands, the next run continues the windows that are still open.
"""

from __future__ import annotations

import os
from typing import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from queuetables.streaming.runner import run_available


def all_windows(windows: DataFrame, out: str, state: str, from_state: Callable[[], list[Column]]) -> DataFrame:
    """Run a windowed aggregation over everything available; return closed and open windows.

    ``windows`` must end in its one windowed aggregation, perhaps with a projection. ``state`` names and types the
    aggregation's buffers, in order; ``from_state`` builds the result's columns from ``key`` and ``value``,
    which has these buffers. Closed windows and the checkpoint lie under ``out``.
    """
    spark = windows.sparkSession
    table, checkpoint = os.path.join(out, "table"), os.path.join(out, "checkpoint")
    run_available(windows.writeStream.outputMode("append").format("parquet").option("path", table), checkpoint)
    closed = spark.read.schema(windows.schema).parquet(table)
    open_ = spark.read.format("statestore").load(checkpoint)
    open_ = open_.select("key", F.col("value").cast(f"struct<{state}>").alias("value")).select(*from_state())
    return closed.unionByName(open_)


def set_size(buffer: str) -> Column:
    """The number of values in the buffer of ``collect_set``.

    Spark keeps it as a row with one array, whose length stands in the 17th byte and those after it, the lowest first.
    """
    digits = [F.conv(F.hex(F.substring(buffer, 17 + k, 1)), 16, 10).cast("bigint") * 256**k for k in range(4)]
    return sum(digits[1:], digits[0])
