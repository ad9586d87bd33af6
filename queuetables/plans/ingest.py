"""Streaming ingestion jobs, one per queue, and the config-driven job over all queues.

Each job streams the landed deliveries of its queue, decodes every micro-batch with the
queue's decoder, and writes a typed table and a quarantine table. The functions return the
typed table once the stream has processed everything available. Tables and checkpoint lie in the
folder ``out``, by default a new one below ``spark.checkpoint.dir``; called again with the same folder, a
job takes what has landed since.
"""

from __future__ import annotations

import hashlib
import os
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from queuetables.plans.decoding import decoder_for, require_compatible_schemas, settings_by_queue
from queuetables.sources import tables as S
from queuetables.streaming.ingest import METRICS_SCHEMA, IngestPaths, ingest, outcome_metrics, quarantine_rows
from queuetables.streaming.runner import epoch_attempts, read_epochs, run_available, write_epoch

ENVELOPE = ["channel_id", "delivery_tag", "received_at"]


def message_id():
    """The message id from the AMQP properties."""
    return F.col("props.message_id").alias("message_id")


def _queue_job(spark: SparkSession, root: str, queue: str, job: str, record_columns, out: str | None) -> DataFrame:
    setting = settings_by_queue(spark, root)[queue]
    subjects = S.subjects_from_rows(S.schema_rows(spark, root))
    decode = decoder_for(setting, subjects)
    paths = IngestPaths(out or S.work_dir(spark, job))
    return ingest(S.deliveries_stream(spark, root, queue), decode, record_columns, paths)


def ingest_readings(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """telemetry.readings into a typed readings table in the reader schema."""
    return _queue_job(spark, root, "telemetry.readings", "ingest_readings", [*ENVELOPE, message_id(), "value.*"], out)


def ingest_orders(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """orders.events (frame byte 0x00) into a typed order-events table."""
    return _queue_job(spark, root, "orders.events", "ingest_orders", [*ENVELOPE, message_id(), "value.*"], out)


def ingest_billing(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """billing.events (frame byte ASCII '2') into a typed billing-events table."""
    return _queue_job(spark, root, "billing.events", "ingest_billing", [*ENVELOPE, message_id(), "value.*"], out)


def ingest_pageviews(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """web.sessions (headerless Avro) into a typed pageviews table."""
    return _queue_job(spark, root, "web.sessions", "ingest_pageviews", [*ENVELOPE, message_id(), "value.*"], out)


def ingest_app_logs(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """app.logs into a table of text lines, decoded leniently."""
    return _queue_job(spark, root, "app.logs", "ingest_app_logs", [*ENVELOPE, F.col("value").alias("line")], out)


def ingest_audit_raw(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """audit.raw into a table of raw bodies, passed through unchanged."""
    return _queue_job(spark, root, "audit.raw", "ingest_audit_raw", [*ENVELOPE, message_id(), F.col("value").alias("body")], out)


def ingest_meter_readings(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """meter.packed through the user's packed-layout decoder into a meter-readings table."""
    return _queue_job(spark, root, "meter.packed", "ingest_meter_readings", [*ENVELOPE, "value.*"], out)


def ingest_all_queues(spark: SparkSession, root: str, out: str) -> DataFrame:
    """Decode every configured queue's deliveries into its own table plus one quarantine.

    Schemas are checked against their readers before the stream starts. Each micro-batch
    is decoded queue by queue; typed rows go to ``<out>/tables/<queue>``, failures of all
    queues to ``<out>/quarantine`` and per-queue counts to ``<out>/metrics``. Returns the
    metrics rows.
    """
    require_compatible_schemas(spark, root)
    settings = settings_by_queue(spark, root)
    subjects = S.subjects_from_rows(S.schema_rows(spark, root))
    decoders = {q: decoder_for(s, subjects) for q, s in settings.items()}
    source = S.deliveries_stream(spark, root).where(F.col("queue").isin(list(decoders)))
    metrics_path = os.path.join(out, "metrics")

    def write_batch(batch: DataFrame, epoch_id: int) -> None:
        batch.persist()
        decoded = {q: decode(batch.where(F.col("queue") == q)).persist() for q, decode in decoders.items()}
        try:
            def write_table(queue: str) -> None:
                records = decoded[queue].where(F.col("error_code").isNull()).select(*ENVELOPE, message_id(), "value")
                write_epoch(records, os.path.join(out, "tables", queue), epoch_id)

            # The queues' tables are independent jobs; submitting them together lets
            # Spark run their tasks side by side instead of one small job at a time.
            with ThreadPoolExecutor(max_workers=min(8, len(decoded))) as pool:
                list(pool.map(write_table, decoded))
            parts = list(decoded.values())
            quarantine = quarantine_rows(parts[0])
            metrics = outcome_metrics(parts[0])
            for dec in parts[1:]:
                quarantine = quarantine.unionByName(quarantine_rows(dec))
                metrics = metrics.unionByName(outcome_metrics(dec))
            write_epoch(quarantine, os.path.join(out, "quarantine"), epoch_id)
            write_epoch(metrics.coalesce(1), metrics_path, epoch_id)
        finally:
            for dec in decoded.values():
                dec.unpersist()
            batch.unpersist()

    run_available(source.writeStream.foreachBatch(write_batch), os.path.join(out, "checkpoint"))
    return read_epochs(spark, metrics_path, METRICS_SCHEMA, keep_epoch=True)


def ingest_by_queue_settings(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Per configured queue: deliveries, decoded and quarantined, from one ingestion run."""
    metrics = ingest_all_queues(spark, root, out or S.work_dir(spark, "ingest_by_queue_settings"))
    totals = metrics.groupBy("queue").agg(
        F.sum("rows").alias("deliveries"), F.sum("records").alias("decoded"), F.sum("failures").alias("quarantined")
    )
    configured = S.table(spark, root, "queue_settings").select("queue")
    out = configured.join(totals, "queue", "left")
    return out.select(
        "queue", *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("deliveries", "decoded", "quarantined")]
    )


def replay_quarantined(
    spark: SparkSession, paths: IngestPaths, decode, record_columns, quarantine_schema
) -> DataFrame:
    """Decode a job's quarantined rows again; move the ones that now decode.

    Recovered rows are appended once to the typed table and removed from quarantine;
    the rest stay, with their new error code. Returns one row per quarantined row with
    ``outcome`` ('recovered' or 'quarantined') and ``error_code``. With unchanged
    schemas nothing is recovered and nothing is written, so running it again changes
    nothing.
    """
    q = read_epochs(spark, paths.quarantine, quarantine_schema, keep_epoch=True)
    redecoded = decode(q.withColumnRenamed("error_code", "previous_code").drop("error_message"))
    redecoded = S.checkpoint(redecoded)
    outcomes = redecoded.select(
        "channel_id", "delivery_tag",
        F.when(F.col("error_code").isNull(), "recovered").otherwise("quarantined").alias("outcome"),
        "error_code",
    )
    recovered = redecoded.where(F.col("error_code").isNull())
    touched = [r["epoch"] for r in recovered.select("epoch").distinct().collect()]
    if touched:
        attempts = epoch_attempts(spark, paths.quarantine)
        for epoch in touched:
            # Below zero, where no micro-batch is; the same if a replay stopped here and runs again.
            replay = -1 - int(hashlib.sha256(os.path.basename(attempts[epoch]).encode()).hexdigest()[:15], 16)
            write_epoch(recovered.where(F.col("epoch") == epoch).select(*record_columns), paths.table, replay)
            keep = redecoded.where((F.col("epoch") == epoch) & F.col("error_code").isNotNull())
            write_epoch(keep.select(*[f.name for f in quarantine_schema.fields]), paths.quarantine, epoch)
    return outcomes


def replay_quarantine(spark: SparkSession, root: str) -> DataFrame:
    """Re-decode the telemetry rows that readings ingestion quarantined, with current schemas."""
    queue = "telemetry.readings"
    setting = settings_by_queue(spark, root)[queue]
    subjects = S.subjects_from_rows(S.schema_rows(spark, root))
    decode = decoder_for(setting, subjects)
    paths = IngestPaths(S.work_dir(spark, "replay_quarantine"))
    source = S.deliveries_stream(spark, root, queue)
    ingest(source, decode, [*ENVELOPE, message_id(), "value.*"], paths)
    probe = quarantine_rows(decode(spark.createDataFrame([], source.schema)))
    return replay_quarantined(spark, paths, decode, [*ENVELOPE, "message_id", "value.*"], probe.schema)
