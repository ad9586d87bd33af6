"""Daily totals of framed Avro event messages.

Messages carry one frame byte and an Event record (event_id, user_id, event_type,
value). Undecodable messages are dropped; the rest are counted per day of receipt and
event type, with values summed as whole cents so the total does not depend on the
order of addition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from queuetables.operators import decode as D


def framed_event_daily_totals(messages: DataFrame, schema_json: str, magic: int = D.MAGIC_ZERO) -> DataFrame:
    """Per day of ``received_at`` and event type: decoded events and value in cents."""
    decoded = D.decode_framed_avro(messages.select("received_at", "body"), schema_json, magic)
    records, _ = D.split_undecodable(decoded)
    return records.groupBy(F.to_date("received_at").alias("day"), F.col("value.event_type").alias("event_type")).agg(
        F.count(F.lit(1)).alias("n_events"),
        F.sum(F.round(F.col("value.value") * 100).cast("bigint")).cast("bigint").alias("value_cents"),
    )
