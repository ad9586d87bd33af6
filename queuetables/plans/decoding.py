"""Decoding jobs: each queue's landed deliveries decoded by its configured payload format.

``queue_settings.payload_format`` names the decoder of a queue:

=================  ==========================================================
raw                body passed through unchanged
text               UTF-8, invalid bytes replaced
avro               one headerless datum of the queue's subject
framed_avro        one frame byte (``magic_byte``), then one datum
versioned_avro     a tag byte picking the writer schema, read into the reader
custom             a user decoder registered for the queue (the meter layout)
=================  ==========================================================

Rows that fail go to quarantine with their body and an error code. Decoding is a
narrow transformation: no job here shuffles the deliveries, except the quarantine
reports, which aggregate them.
"""

from __future__ import annotations

import os
from typing import Callable

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.window import Window

from queuetables.functions import avro as A
from queuetables.functions.meter import METER_READING_TYPE, decode_meter_packed
from queuetables.operators import decode as D
from queuetables.sources import tables as S

# Queues whose payload_format is 'custom', with the Python decoder and its result type.
CUSTOM_DECODERS: dict[str, tuple[Callable[[bytes], object], T.DataType]] = {
    "meter.packed": (decode_meter_packed, METER_READING_TYPE),
}

DECODED_COLUMNS = ["channel_id", "delivery_tag", "value", "error_code", "error_message"]
QUARANTINE_COLUMNS = ["queue", "channel_id", "delivery_tag", "received_at", "body", "error_code"]


def decoder_for(setting, subjects: dict[str, S.Subject], custom=None) -> Callable[[DataFrame], DataFrame]:
    """The decoder of one ``queue_settings`` row, as a DataFrame -> DataFrame function."""
    custom = CUSTOM_DECODERS if custom is None else custom
    fmt = setting["payload_format"]
    if fmt == "raw":
        return D.decode_raw
    if fmt == "text":
        return D.decode_text
    if fmt == "custom":
        fn, rtype = custom[setting["queue"]]
        return lambda df: D.decode_with(df, fn, rtype)
    subj = subjects[setting["subject"]]
    if fmt == "avro":
        return lambda df: D.decode_avro(df, subj.untagged, reader_json=subj.reader)
    if fmt == "framed_avro":
        magic = int(setting["magic_byte"])
        writer = subj.writers.get(magic, subj.reader)
        return lambda df: D.decode_framed_avro(df, writer, magic=magic, reader_json=subj.reader)
    if fmt == "versioned_avro":
        writers = {int(t): js for t, js in subj.writers.items() if t is not None}
        return lambda df: D.decode_versioned_avro(df, writers, subj.reader)
    raise ValueError(f"unknown payload_format {fmt!r} for queue {setting['queue']}")


def settings_by_queue(spark: SparkSession, root: str) -> dict[str, object]:
    return {r["queue"]: r for r in S.queue_settings(spark, root)}


def decode_queue(spark: SparkSession, root: str, queue: str, df: DataFrame | None = None) -> DataFrame:
    """Decode the deliveries of one queue with its configured decoder."""
    setting = settings_by_queue(spark, root)[queue]
    subjects = S.subjects_from_rows(S.schema_rows(spark, root))
    df = S.deliveries(spark, root, queue) if df is None else df
    return decoder_for(setting, subjects)(df)


def _decoded_view(spark: SparkSession, root: str, queue: str) -> DataFrame:
    return decode_queue(spark, root, queue).select(*DECODED_COLUMNS)


def decode_raw(spark: SparkSession, root: str) -> DataFrame:
    """Every delivery's body passed through unchanged; only null bodies are flagged."""
    return D.decode_raw(S.deliveries(spark, root)).select(*DECODED_COLUMNS)


def decode_text(spark: SparkSession, root: str) -> DataFrame:
    """app.logs bodies as UTF-8 text with invalid bytes replaced; no body fails."""
    return D.decode_text(S.deliveries(spark, root, "app.logs")).select(*DECODED_COLUMNS)


def decode_text_strict(spark: SparkSession, root: str) -> DataFrame:
    """app.logs bodies as UTF-8 text; bodies that are not valid UTF-8 are malformed."""
    return D.decode_text(S.deliveries(spark, root, "app.logs"), strict=True).select(*DECODED_COLUMNS)


def decode_avro(spark: SparkSession, root: str) -> DataFrame:
    """web.sessions bodies, each one headerless Avro datum, as PageView records."""
    subj = S.subject(spark, root, "PageView")
    df = S.deliveries(spark, root, "web.sessions")
    return D.decode_avro(df, subj.untagged, reader_json=subj.reader).select(*DECODED_COLUMNS)


def strip_magic_byte(spark: SparkSession, root: str, magic: int = D.MAGIC_ZERO) -> DataFrame:
    """orders.events bodies with their frame byte checked and split off."""
    df = D.strip_magic_byte(S.deliveries(spark, root, "orders.events"), magic)
    return df.select("channel_id", "delivery_tag", "magic", "payload", "error_code")


def decode_framed_avro(spark: SparkSession, root: str) -> DataFrame:
    """orders.events: frame byte 0x00, then an OrderEvent datum."""
    subj = S.subject(spark, root, "OrderEvent")
    df = S.deliveries(spark, root, "orders.events")
    writer = subj.writers.get(D.MAGIC_ZERO, subj.reader)
    return D.decode_framed_avro(df, writer, D.MAGIC_ZERO, reader_json=subj.reader).select(*DECODED_COLUMNS)


def decode_framed_avro_2(spark: SparkSession, root: str) -> DataFrame:
    """billing.events: frame byte ASCII '2' (0x32), then a BillingEvent datum."""
    subj = S.subject(spark, root, "BillingEvent")
    df = S.deliveries(spark, root, "billing.events")
    writer = subj.writers.get(D.MAGIC_ASCII_2, subj.reader)
    return D.decode_framed_avro(df, writer, D.MAGIC_ASCII_2, reader_json=subj.reader).select(*DECODED_COLUMNS)


def decode_versioned_avro(spark: SparkSession, root: str) -> DataFrame:
    """telemetry.readings: the tag byte picks the Reading version, read into the reader."""
    return _decoded_view(spark, root, "telemetry.readings")


def decode_with(spark: SparkSession, root: str) -> DataFrame:
    """meter.packed bodies through the user's packed-layout decoder."""
    fn, rtype = CUSTOM_DECODERS["meter.packed"]
    df = S.deliveries(spark, root, "meter.packed")
    return D.decode_with(df, fn, rtype).select(*DECODED_COLUMNS)


# ------------------------------------------------------------------- quarantine


def format_specs(spark: SparkSession, root: str, custom=None) -> dict[str, tuple]:
    """Each configured queue's format, in the form :func:`check_by_queue` takes."""
    custom = CUSTOM_DECODERS if custom is None else custom
    subjects = S.subjects_from_rows(S.schema_rows(spark, root))
    specs = {}
    for queue, s in settings_by_queue(spark, root).items():
        fmt = s["payload_format"]
        if fmt in ("raw", "text"):
            specs[queue] = (fmt,)
        elif fmt == "custom":
            specs[queue] = ("custom", custom[queue][0])
        else:
            subj = subjects[s["subject"]]
            if fmt == "avro":
                specs[queue] = ("avro", subj.untagged, subj.reader)
            elif fmt == "framed_avro":
                magic = int(s["magic_byte"])
                specs[queue] = ("framed_avro", subj.writers.get(magic, subj.reader), subj.reader, magic)
            else:
                writers = {int(t): js for t, js in subj.writers.items() if t is not None}
                specs[queue] = ("versioned_avro", writers, subj.reader)
    return specs


def quarantine_undecodable(spark: SparkSession, root: str) -> DataFrame:
    """Every delivery that its queue's decoder rejects, with the body and the reason.

    One scan of the deliveries and one Arrow UDF call per batch check every queue's
    format at once; only configured queues are checked.
    """
    specs = format_specs(spark, root)
    d = S.deliveries(spark, root).where(F.col("queue").isin(list(specs)))
    d = d.select("queue", "channel_id", "delivery_tag", "received_at", "body")
    checked = D.check_by_queue(d, specs)
    return checked.where(F.col("error_code").isNotNull()).select(*QUARANTINE_COLUMNS)


def quarantine_summary(spark: SparkSession, root: str) -> DataFrame:
    """Rejected deliveries per queue and error code, with first and last receipt."""
    q = quarantine_undecodable(spark, root)
    return q.groupBy("queue", "error_code").agg(
        F.count(F.lit(1)).alias("failures"),
        F.min("received_at").alias("first_received"),
        F.max("received_at").alias("last_received"),
    )


def quarantine_examples(spark: SparkSession, root: str, per_kind: int = 3) -> DataFrame:
    """Up to ``per_kind`` example bodies per queue and error code, the earliest received.

    Rows equal in (channel_id, delivery_tag) are copies of one delivery and count once.

    ``row_number() <= k`` lets Spark keep only the first k rows of each group on the map
    side before the shuffle, so a kind with millions of rows costs no more than a small one.
    """
    q = quarantine_undecodable(spark, root).dropDuplicates(["channel_id", "delivery_tag"])
    w = Window.partitionBy("queue", "error_code").orderBy("received_at", "channel_id", "delivery_tag")
    ranked = q.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= per_kind)
    return ranked.select(
        "queue", "error_code", F.col("rank").cast("int").alias("rank"),
        "channel_id", "delivery_tag", "received_at", "body",
    )


# --------------------------------------------------------------- split and report


class SplitResult:
    """Records and quarantine of one decoding run, with its counts."""

    def __init__(self, records: DataFrame, quarantine: DataFrame, counts: dict):
        self.records = records
        self.quarantine = quarantine
        self.counts = counts


def split_and_store(decoded: DataFrame, path: str) -> SplitResult:
    """Write decoded rows once, partitioned by outcome, and return both outputs.

    Records keep their value, quarantine rows keep body and error; one pass over the
    input writes both, and the observed counts are reported from that same pass.
    """
    obs = Observation("decode_outcomes")
    out = decoded.withColumn("outcome", F.when(F.col("error_code").isNull(), "record").otherwise("quarantine"))
    out = out.withColumns(
        {
            "body": F.when(F.col("outcome") == "quarantine", F.col("body")),
            "value": F.when(F.col("outcome") == "record", F.col("value")),
        }
    )
    out.observe(obs, *D.outcome_counts(out)).write.partitionBy("outcome").mode("errorifexists").parquet(path)
    spark = decoded.sparkSession
    stored = spark.read.parquet(path)
    records = stored.where(F.col("outcome") == "record").drop("outcome", "error_code", "error_message", "body")
    quarantine = stored.where(F.col("outcome") == "quarantine").drop("outcome", "value")
    return SplitResult(records, quarantine, obs.get)


def split_undecodable(spark: SparkSession, root: str) -> DataFrame:
    """orders.events messages that decode; the rest are written to a quarantine table."""
    decoded = decode_queue(spark, root, "orders.events")
    decoded = decoded.select("channel_id", "delivery_tag", "received_at", "body", "value", "error_code", "error_message")
    result = split_and_store(decoded, os.path.join(S.work_dir(spark, "split_undecodable"), "orders"))
    return result.records.select("channel_id", "delivery_tag", "received_at", "value")


# ---------------------------------------------------------- schema compatibility


def schema_compatibility_check(spark: SparkSession, root: str) -> DataFrame:
    """Whether each registered schema's data resolves to its subject's reader schema.

    A subject without exactly one reader gives false for all of its rows. Jobs call
    :func:`require_compatible_schemas` before decoding, which stops them on a false row.
    """
    schemas = S.table(spark, root, "avro_schemas").select("subject", "version_tag", "schema_json", "is_reader").distinct()
    readers = (
        schemas.where("is_reader")
        .groupBy("subject")
        .agg(F.count("*").alias("n_readers"), F.min("schema_json").alias("reader_json"))
    )
    pairs = schemas.join(readers, "subject", "left")

    @F.pandas_udf(T.BooleanType())
    def resolves(writer, reader, n):
        import pandas as pd

        out = []
        for w, r, k in zip(writer, reader, n):
            out.append(bool(k == 1 and r is not None and A.check_compatible(w, r)[0]))
        return pd.Series(out, dtype=bool)

    checked = pairs.select(
        "subject", "version_tag",
        resolves("schema_json", "reader_json", F.coalesce("n_readers", F.lit(0))).alias("compatible"),
    )
    return checked.groupBy("subject", "version_tag").agg(F.bool_and("compatible").alias("compatible"))


def require_compatible_schemas(spark: SparkSession, root: str) -> None:
    """Raise when any registered schema cannot be read into its subject's reader.

    The schema table is configuration (read after a size check), so this pre-flight
    check runs on the driver, before any job reads data.
    """
    rows = S.schema_rows(spark, root)
    readers: dict[str, set] = {}
    for r in rows:
        if r["is_reader"]:
            readers.setdefault(r["subject"], []).append(r["schema_json"])
    bad = []
    for r in rows:
        found = readers.get(r["subject"], [])
        if len(found) != 1 or not A.check_compatible(r["schema_json"], found[0])[0]:
            bad.append(f"{r['subject']}/{r['version_tag']}")
    if bad:
        raise A.AvroResolutionError(f"incompatible schemas: {', '.join(sorted(set(bad)))}")
