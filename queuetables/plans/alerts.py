"""Alerts for paid orders that stay where they are.

The orders stream keeps, per order, when it was first paid and when it first moved on. After each micro-batch the
alerts that it raised, changed or withdrew are appended to a log, which people or a pager can follow. An order that
sends nothing more is found too, as soon as any order's event time is 24 hours past its payment.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from queuetables.plans.streams import decoded_stream
from queuetables.sources import tables as S
from queuetables.streaming.runner import read_epochs, write_epoch
from queuetables.streaming.upsert import Merged, merge_stream

TIME_TO_SHIP = dt.timedelta(hours=24)
ALERT = T.StructType().add("order_id", "long").add("account_id", "long").add("paid_at", "timestamp").add("moved_at", "timestamp")
CHANGE = T.StructType([*ALERT.fields, T.StructField("change", T.StringType())])
PAYMENT = T.StructType().add("ts", "timestamp").add("account_id", "long")
STATE = (
    T.StructType().add("order_id", "long").add("paid_at", "timestamp").add("payment", PAYMENT)
    .add("moved_at", "timestamp").add("last_ts", "timestamp")
)


def reduced(rows: DataFrame) -> DataFrame:
    """One row per order: its first payment, its first event after CREATED and PAID, and its latest event."""
    first = rows.groupBy("order_id").agg(
        F.min("payment").alias("payment"), F.min("moved_at").alias("moved_at"), F.max("last_ts").alias("last_ts")
    )
    return first.select("order_id", F.col("payment.ts").alias("paid_at"), "payment", "moved_at", "last_ts")


def overdue(orders: DataFrame, now) -> DataFrame:
    """Orders not moved on within 24 hours of payment, when the latest event of any order is of the time ``now``."""
    stuck = F.col("moved_at").isNull() | (F.col("moved_at") > F.col("paid_at") + F.lit(TIME_TO_SHIP))
    due = F.col("paid_at") < F.lit(now).cast("timestamp") - F.lit(TIME_TO_SHIP)
    return orders.where(due & stuck).select("order_id", "payment.account_id", "paid_at", "moved_at")


def alert_changes(merged: Merged) -> DataFrame:
    """Alerts that a micro-batch raised, changed or withdrew, with ``change`` saying which.

    These are alerts of the orders in it, and of others whose 24 hours ended since the micro-batch before.
    """
    mine = merged.updates.select("order_id")
    old = overdue(merged.before, merged.reached_before).join(mine, "order_id", "left_semi")
    new = overdue(merged.after, merged.reached).join(mine, "order_id", "left_semi")
    if merged.reached_before is not None:
        lately = merged.table.where(F.col("paid_at") >= F.lit(merged.reached_before - TIME_TO_SHIP))
        new = new.unionByName(overdue(lately, merged.reached).join(mine, "order_id", "left_anti"))
    both = old.select("order_id", F.struct(*ALERT.names).alias("old")).join(
        new.select("order_id", F.struct(*ALERT.names).alias("new")), "order_id", "full"
    )
    change = F.when(F.col("old").isNull(), "raised").when(F.col("new").isNull(), "withdrawn").otherwise("changed")
    changed = both.where(~F.col("old").eqNullSafe(F.col("new"))).withColumn("change", change)
    return changed.select(F.coalesce("new", "old").alias("alert"), "change").select("alert.*", "change")


def alert_log(spark: SparkSession, out: str) -> DataFrame:
    """All alerts raised, changed and withdrawn so far, with the micro-batch (``epoch``) that did it."""
    return read_epochs(spark, os.path.join(out, "alerts"), CHANGE, keep_epoch=True)


def unshipped_order_alerts(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Paid orders that had not moved on 24 hours after payment, by all that has landed.

    Events count however late they come. With the same ``out`` folder, a later call takes what has landed
    since; :func:`alert_log` has the history.
    """
    out = out or S.work_dir(spark, "unshipped_order_alerts")
    status, ts = F.col("value.status"), F.col("value.ts")
    events = decoded_stream(spark, root, "orders.events").select(
        F.col("value.order_id").alias("order_id"),
        F.when(status == "PAID", F.struct(ts.alias("ts"), F.col("value.account_id").alias("account_id"))).alias("payment"),
        F.when(~status.isin("CREATED", "PAID"), ts).alias("moved_at"),
        ts.alias("last_ts"),
    )
    log = lambda merged: write_epoch(alert_changes(merged), os.path.join(out, "alerts"), merged.epoch_id)
    orders = merge_stream(
        events, "order_id", reduced, lambda old, new: reduced(old.unionByName(new)), os.path.join(out, "orders"), STATE,
        time="last_ts", order="paid_at", on_merge=log,
    )
    return overdue(orders, orders.agg(F.max("last_ts")).first()[0])
