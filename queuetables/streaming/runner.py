"""Running streams to completion and the epoch-keyed tables they write.

Stream outputs here are written from ``foreachBatch`` into one folder per micro-batch
and attempt (``epoch=<id>/attempt=<time>-<id>``). When Spark replays a micro-batch after
a failure, the new attempt gets its own folder; readers take, for each micro-batch, the
newest attempt that Spark finished writing (it holds ``_SUCCESS``). The output thus
holds each batch exactly once although the sink function runs at least once, and no
earlier output is ever deleted or overwritten.
"""

from __future__ import annotations

import os
import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


def run_available(writer, checkpoint: str):
    """Start ``writer`` (a DataStreamWriter) with ``availableNow`` and wait for it to end.

    Everything available when the query starts is processed, in as many micro-batches
    as the source limits ask for; progress is kept in ``checkpoint``, so the next run
    resumes after the last committed batch.
    """
    q = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    q.awaitTermination()
    if q.exception() is not None:
        raise q.exception()
    return q


def write_epoch(df: DataFrame, root: str, epoch_id: int) -> None:
    """Write one micro-batch's rows as a new attempt folder of that micro-batch."""
    attempt = f"{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"
    df.write.mode("errorifexists").parquet(os.path.join(root, f"epoch={epoch_id}", f"attempt={attempt}"))


def _fs(spark: SparkSession, path: str):
    p = spark._jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(spark._jsc.hadoopConfiguration())


def _children(spark: SparkSession, path: str) -> list[str]:
    p, fs = _fs(spark, path)
    if not fs.exists(p):
        return []
    return [st.getPath().getName() for st in fs.listStatus(p) if st.isDirectory()]


def epoch_attempts(spark: SparkSession, root: str) -> dict[int, str]:
    """For each micro-batch with a finished attempt under ``root``, its newest one."""
    out = {}
    for name in _children(spark, root):
        if not name.startswith("epoch="):
            continue
        epoch = int(name[len("epoch="):])
        attempts = sorted((a for a in _children(spark, os.path.join(root, name)) if a.startswith("attempt=")), reverse=True)
        for a in attempts:
            done, fs = _fs(spark, os.path.join(root, name, a, "_SUCCESS"))
            if fs.exists(done):
                out[epoch] = os.path.join(root, name, a)
                break
    return out


def epochs(spark: SparkSession, root: str) -> list[int]:
    """The micro-batch ids that have a finished attempt under ``root``."""
    return sorted(epoch_attempts(spark, root))


def read_epochs(spark: SparkSession, root: str, schema: T.StructType, keep_epoch: bool = False) -> DataFrame:
    """All rows written by :func:`write_epoch` under ``root``: one attempt per micro-batch."""
    chosen = epoch_attempts(spark, root)
    full = T.StructType([*schema.fields, T.StructField("epoch", T.LongType()), T.StructField("attempt", T.StringType())])
    if not chosen:
        df = spark.createDataFrame([], full)
    else:
        df = spark.read.schema(full).option("basePath", root).parquet(*[chosen[e] for e in sorted(chosen)])
    df = df.drop("attempt")
    return df if keep_epoch else df.drop("epoch")


