"""Decoded records of one queue, the shared input of the domain jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from queuetables.operators import decode as D
from queuetables.operators import dedupe as DD
from queuetables.plans.decoding import decode_queue
from queuetables.sources import tables as S

ENVELOPE = ["queue", "message_id", "channel_id", "delivery_tag", "received_at"]


def decoded_records(
    spark: SparkSession, root: str, queue: str, once: bool = False, with_tag: bool = False
) -> DataFrame:
    """Rows of ``queue`` that decode, with envelope columns and the record's fields.

    With ``once``, each message is kept once, from its first landing, and deduplication
    runs before decoding so the decoder sees each message only once. ``with_tag`` adds
    the body's first byte as ``version_tag``.
    """
    d = S.deliveries(spark, root, queue).withColumn("message_id", F.col("props.message_id"))
    d = d.withColumn("correlation_id", F.col("props.correlation_id"))
    if once:
        d = DD.first_landings(d, carry=["body", "correlation_id"])
    else:
        d = d.select(*ENVELOPE, "correlation_id", "body")
    dec = decode_queue(spark, root, queue, d)
    extra = [D.first_byte("body").alias("version_tag")] if with_tag else []
    return dec.where(F.col("error_code").isNull()).select(*ENVELOPE, "correlation_id", *extra, "value.*")


def not_nan(c: str) -> F.Column:
    """The value, or null when it is NaN (Spark orders NaN above every number)."""
    return F.when(~F.isnan(F.col(c)), F.col(c))
