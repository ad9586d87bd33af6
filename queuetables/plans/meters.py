"""Meter readings (meter.packed): register deltas and hourly energy per account.

Rows with the same (meter_id, read_at) are one reading: repeats, redeliveries and
resends carry the same bytes. A register that goes down was reset, so the delta is the
new register value itself.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from queuetables.operators.sequence import with_previous
from queuetables.plans.common import decoded_records
from queuetables.sources.tables import stored


def meter_readings(spark: SparkSession, root: str) -> DataFrame:
    """One row per (meter_id, read_at) among decoded meter.packed messages."""
    m = decoded_records(spark, root, "meter.packed")
    return m.groupBy("meter_id", "read_at").agg(
        F.min(F.struct("account_id", "register_wh")).alias("r")
    ).select("meter_id", "read_at", "r.account_id", "r.register_wh")


def meter_deltas(spark: SparkSession, root: str) -> DataFrame:
    """Per meter, the register change since its previous reading (resets handled)."""
    r = stored(meter_readings(spark, root), "meter_readings")  # read for the rows and for the ends of days
    prev = with_previous(r, ["meter_id"], "read_at", F.to_date("read_at"), ["register_wh"])
    delta = F.col("register_wh") - F.col("prev_register_wh")
    return prev.select(
        "meter_id", "account_id", "read_at", "register_wh",
        F.when(delta < 0, F.col("register_wh")).otherwise(delta).alias("delta_wh"),
    )


def meter_hourly_consumption(spark: SparkSession, root: str) -> DataFrame:
    """Energy per account and hour from register deltas, with the meters that reported."""
    d = meter_deltas(spark, root).where(F.col("delta_wh").isNotNull())
    return d.groupBy("account_id", F.date_trunc("hour", "read_at").alias("hour")).agg(
        F.sum("delta_wh").cast("bigint").alias("wh"), F.count_distinct("meter_id").alias("meters")
    )
