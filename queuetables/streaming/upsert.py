"""Merging micro-batches into a keyed state table that is kept in buckets.

A key's hash names its bucket. Each micro-batch is reduced to one row per key and merged with the
buckets that hold these keys; only they are written anew, into a folder of the micro-batch. A
list of where each bucket now lies is written last, and the newest finished list (it holds
``_SUCCESS``) is the table. A half-written micro-batch is therefore never read, and nothing is
overwritten. The merge functions used here are idempotent (greatest value, set union), so a
micro-batch replayed after a failure leaves the table as it was. Paths go through Hadoop's
FileSystem API, so the table can live on any storage Spark writes to.

The list also says which event time each bucket has reached, so that a job can tell what became due
since the micro-batch before without reading the table for it.
"""

from __future__ import annotations

import datetime as dt
import os
import uuid
from dataclasses import dataclass
from typing import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from queuetables.streaming.runner import run_available

BUCKETS = 32
LISTED = "bucket int, folder string, reached timestamp"


@dataclass
class Merged:
    """What one micro-batch did to a table: its rows, the touched buckets before and after, the whole table
    after, and the latest event time before and after."""

    epoch_id: int
    updates: DataFrame
    before: DataFrame
    after: DataFrame
    table: DataFrame
    reached_before: dt.datetime | None
    reached: dt.datetime | None


def _newest(spark: SparkSession, root: str, below: str | None = None) -> str | None:
    """The newest complete folder under ``root``, of those whose names sort before ``below``."""
    path = spark._jvm.org.apache.hadoop.fs.Path(root)
    fs = path.getFileSystem(spark._jsc.hadoopConfiguration())
    names = sorted((f.getPath().getName() for f in fs.listStatus(path)), reverse=True) if fs.exists(path) else []
    names = [name for name in names if below is None or name < below]
    done = lambda name: fs.exists(spark._jvm.org.apache.hadoop.fs.Path(os.path.join(root, name, "_SUCCESS")))
    return next((os.path.join(root, name) for name in names if done(name)), None)


def _listed(spark: SparkSession, root: str, below: str | None = None) -> dict[int, tuple[str, dt.datetime | None]]:
    """Where each bucket of the table at ``root`` lies and the event time it has reached."""
    newest = _newest(spark, os.path.join(root, "_buckets"), below)
    return {r["bucket"]: (r["folder"], r["reached"]) for r in spark.read.schema(LISTED).parquet(newest).collect()} if newest else {}


def bucket_folders(spark: SparkSession, root: str) -> dict[int, str]:
    """Where each bucket of the table at ``root`` lies now."""
    return {bucket: folder for bucket, (folder, _) in _listed(spark, root).items()}


def _read(spark: SparkSession, folders: list[str], schema: T.StructType) -> DataFrame:
    return spark.read.schema(schema).parquet(*folders) if folders else spark.createDataFrame([], schema)


def read_state(spark: SparkSession, root: str, schema: T.StructType) -> DataFrame:
    """The table at ``root``."""
    return _read(spark, sorted(bucket_folders(spark, root).values()), schema)


def merge_stream(
    stream: DataFrame,
    key: str,
    reduce_batch: Callable[[DataFrame], DataFrame],
    merge: Callable[[DataFrame, DataFrame], DataFrame],
    root: str,
    schema: T.StructType,
    buckets: int = BUCKETS,
    time: str | None = None,
    order: str | None = None,
    on_merge: Callable[[Merged], None] | None = None,
) -> DataFrame:
    """Run ``stream`` to completion, merging every micro-batch into the table at ``root``.

    ``reduce_batch`` turns a micro-batch into one row per ``key``; ``merge(old, new)`` combines the table's
    rows with those; all have the columns of ``schema``. Returns the final table. A table keeps the number of
    ``buckets`` it was begun with.

    ``on_merge`` is called after each micro-batch, again if the micro-batch is replayed, then with the same rows.
    ``time`` names the column with a row's latest event time. Files are sorted by ``order``, so that a
    filter on it reads only a part of them.
    """
    bucket = F.pmod(F.xxhash64(key), F.lit(buckets)).cast("int")

    def write_batch(batch: DataFrame, epoch_id: int) -> None:
        spark = batch.sparkSession
        updates = reduce_batch(batch).persist()
        try:
            latest = F.max(time) if time else F.lit(None).cast("timestamp")
            touched = dict(map(tuple, updates.groupBy(bucket).agg(latest).collect()))
            # a replayed micro-batch starts from the table as it was before its first attempt
            listed = _listed(spark, root, below=f"v{epoch_id:012d}")
            before = _read(spark, [listed[b][0] for b in sorted(touched) if b in listed], schema)
            name = f"v{epoch_id:012d}-{uuid.uuid4().hex[:8]}"
            merged = merge(before, updates).withColumn("bucket", bucket).repartition(max(1, len(touched)), "bucket")
            merged = merged.sortWithinPartitions("bucket", order) if order else merged
            merged.write.partitionBy("bucket").parquet(os.path.join(root, name))
            later = lambda *times: max((t for t in times if t is not None), default=None)
            now = listed | {
                b: (os.path.join(root, name, f"bucket={b}"), later(t, listed.get(b, (None, None))[1])) for b, t in touched.items()
            }
            if now:
                rows = spark.createDataFrame([(b, *where) for b, where in sorted(now.items())], LISTED)
                rows.coalesce(1).write.parquet(os.path.join(root, "_buckets", name))
            if on_merge:
                after, table = [now[b][0] for b in sorted(touched)], [folder for folder, _ in now.values()]
                reached = [later(*(t for _, t in lists.values())) for lists in (listed, now)]
                on_merge(Merged(epoch_id, updates, before, _read(spark, after, schema), _read(spark, table, schema), *reached))
        finally:
            updates.unpersist()

    run_available(stream.writeStream.foreachBatch(write_batch), os.path.join(root, "_checkpoint"))
    return read_state(stream.sparkSession, root, schema)
