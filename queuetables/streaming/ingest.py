"""Streaming ingestion: landed deliveries to a typed table plus a quarantine table.

One stream per job reads landing files, decodes each micro-batch once, and writes the
rows that decode to the typed table and the others, with body and error code, to the
quarantine table. Per-batch record and failure counts go to a metrics table. Progress
lives in the checkpoint, so a stopped job resumes after its last committed batch.
"""

from __future__ import annotations

import os
from dataclasses import dataclass
from typing import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from queuetables.streaming.runner import read_epochs, run_available, write_epoch

QUARANTINE_FIELDS = [
    "queue", "channel_id", "delivery_tag", "received_at", "message_id", "body", "error_code", "error_message",
]

METRICS_SCHEMA = T.StructType(
    [
        T.StructField("queue", T.StringType()),
        T.StructField("rows", T.LongType()),
        T.StructField("records", T.LongType()),
        T.StructField("failures", T.LongType()),
    ]
)


@dataclass
class IngestPaths:
    """Where one ingestion job keeps its outputs and its checkpoint."""

    root: str

    @property
    def table(self) -> str:
        return os.path.join(self.root, "table")

    @property
    def quarantine(self) -> str:
        return os.path.join(self.root, "quarantine")

    @property
    def metrics(self) -> str:
        return os.path.join(self.root, "metrics")

    @property
    def checkpoint(self) -> str:
        return os.path.join(self.root, "checkpoint")


def quarantine_rows(decoded: DataFrame) -> DataFrame:
    """The failed rows of a decoded batch, in the shared quarantine shape."""
    d = decoded if "message_id" in decoded.columns else decoded.withColumn("message_id", F.col("props.message_id"))
    return d.where(F.col("error_code").isNotNull()).select(*QUARANTINE_FIELDS)


def outcome_metrics(decoded: DataFrame, by_queue: bool = True) -> DataFrame:
    keys = ["queue"] if by_queue else []
    return decoded.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("error_code").isNull()).alias("records"),
        F.count_if(F.col("error_code").isNotNull()).alias("failures"),
    )


def ingest(
    source: DataFrame,
    decode: Callable[[DataFrame], DataFrame],
    record_columns: Sequence[str | Column],
    paths: IngestPaths,
) -> DataFrame:
    """Run one ingestion stream over everything available; return the typed table.

    ``decode`` turns envelope rows into decoded rows (``value``, ``error_code``, ...);
    ``record_columns`` selects the typed table's columns from the decoded rows.
    """
    spark = source.sparkSession
    probe = decode(spark.createDataFrame([], source.schema))
    record_schema = probe.where(F.col("error_code").isNull()).select(*record_columns).schema
    quarantine_schema = quarantine_rows(probe).schema

    def write_batch(batch: DataFrame, epoch_id: int) -> None:
        decoded = decode(batch)
        decoded.persist()
        try:
            write_epoch(decoded.where(F.col("error_code").isNull()).select(*record_columns), paths.table, epoch_id)
            write_epoch(quarantine_rows(decoded), paths.quarantine, epoch_id)
            write_epoch(outcome_metrics(decoded), paths.metrics, epoch_id)
        finally:
            decoded.unpersist()

    run_available(source.writeStream.foreachBatch(write_batch), paths.checkpoint)
    return read_table(spark, paths.table, record_schema)


def read_table(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    return read_epochs(spark, path, schema)


def read_quarantine(spark: SparkSession, paths: IngestPaths, schema: T.StructType) -> DataFrame:
    return read_epochs(spark, paths.quarantine, schema)


def read_metrics(spark: SparkSession, paths: IngestPaths) -> DataFrame:
    return read_epochs(spark, paths.metrics, METRICS_SCHEMA, keep_epoch=True)
