"""Message identity under at-least-once delivery.

Rows equal in ``(channel_id, delivery_tag)`` are copies of one landed delivery (a file
stored twice). A *message* is identified by ``(queue, props.message_id)``; a delivery
without a message id is its own message, identified by ``(channel_id, delivery_tag)``.
A message's first landing is its least ``(received_at, channel_id, delivery_tag)``.

Everything here is a grouped aggregation, so Spark combines rows map-side before the
shuffle: a message redelivered a million times costs one row per map task.
"""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MESSAGE_KEY = ["queue", "message_id", "_key_channel", "_key_tag"]


def with_message_key(df: DataFrame) -> DataFrame:
    """Add ``message_id`` (from props) and the hidden key columns of a message."""
    if "message_id" not in df.columns:
        df = df.withColumn("message_id", F.col("props.message_id"))
    no_id = F.col("message_id").isNull()
    return df.withColumns(
        {
            "_key_channel": F.when(no_id, F.col("channel_id")),
            "_key_tag": F.when(no_id, F.col("delivery_tag")),
        }
    )


def distinct_deliveries(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """One row per ``(channel_id, delivery_tag)``; identical repeated rows count once."""
    cols = list(dict.fromkeys(["channel_id", "delivery_tag", *columns]))
    return df.select(*cols).dropDuplicates(["channel_id", "delivery_tag"])


def first_landings(df: DataFrame, carry: Sequence[str] = (), with_copies: bool = False) -> DataFrame:
    """One row per message from its first landing, with ``carry`` columns of that row.

    Returns ``queue, message_id, channel_id, delivery_tag, received_at``, the carried
    columns and, when asked, ``copies``: the distinct deliveries of the message.
    """
    carry = [c for c in carry if c not in ("queue", "message_id", "channel_id", "delivery_tag", "received_at")]
    keyed = with_message_key(df)
    first = F.min(F.struct("received_at", "channel_id", "delivery_tag", *carry)).alias("_first")
    if with_copies:
        per_delivery = keyed.groupBy(*MESSAGE_KEY, "channel_id", "delivery_tag").agg(
            F.min(F.struct("received_at", "channel_id", "delivery_tag", *carry)).alias("_row")
        )
        grouped = per_delivery.groupBy(*MESSAGE_KEY).agg(
            F.min("_row").alias("_first"), F.count(F.lit(1)).cast("int").alias("copies")
        )
        extra = ["copies"]
    else:
        grouped = keyed.groupBy(*MESSAGE_KEY).agg(first)
        extra = []
    return grouped.select(
        "queue",
        "message_id",
        *[F.col(f"_first.{c}").alias(c) for c in ("channel_id", "delivery_tag", "received_at", *carry)],
        *extra,
    )
