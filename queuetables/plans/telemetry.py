"""Telemetry readings: lateness, device activity, anomalies, rollups and pivots.

Readings are telemetry.readings messages decoded into the reader version of the
Reading schema, each message once (from its first landing). NaN values are kept in
counts and left out of means, minima and maxima.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from queuetables.operators.sequence import trailing_mean
from queuetables.plans.common import decoded_records, not_nan
from queuetables.sources.tables import stored

PIVOT_METRICS = ["temperature", "humidity", "pressure", "co2", "battery", "rssi", "voltage"]
LATE_AFTER_MINUTES = 10
STALE_AFTER_HOURS = 24
ANOMALY_SIGMAS = 4
ANOMALY_MIN_READINGS = 10
MOVING_WINDOW = 5


def readings(spark: SparkSession, root: str, with_tag: bool = False) -> DataFrame:
    """Decoded readings, each message once, with the envelope of its first landing."""
    return decoded_records(spark, root, "telemetry.readings", once=True, with_tag=with_tag)


def late_readings(spark: SparkSession, root: str) -> DataFrame:
    """Per day of reading time: readings, and those that arrived over ten minutes later."""
    r = readings(spark, root)
    late = (F.unix_micros("received_at") - F.unix_micros("ts")) > LATE_AFTER_MINUTES * 60 * 1_000_000
    out = r.groupBy(F.to_date("ts").alias("day")).agg(
        F.count(F.lit(1)).alias("readings"), F.count_if(late).alias("late")
    )
    return out.withColumn("late_share", F.col("late") / F.col("readings"))


def device_last_seen(spark: SparkSession, root: str) -> DataFrame:
    """Per device: latest reading time, the account of that reading, and reading count."""
    r = readings(spark, root)
    out = r.groupBy("device_id").agg(
        F.max(F.struct("ts", (-F.col("account_id")).alias("neg_account"))).alias("last"),
        F.count(F.lit(1)).alias("readings"),
    )
    return out.select(
        "device_id", (-F.col("last.neg_account")).alias("account_id"), F.col("last.ts").alias("last_ts"), "readings"
    )


def stale_devices(spark: SparkSession, root: str, hours: int = STALE_AFTER_HOURS) -> DataFrame:
    """Devices silent for more than ``hours`` before the latest reading of all devices."""
    last = readings(spark, root).groupBy("device_id").agg(F.max("ts").alias("last_ts"))
    latest = last.select(F.max("last_ts")).scalar()
    silent = (F.unix_micros(latest) - F.unix_micros("last_ts")) / F.lit(3_600_000_000.0)
    return last.withColumn("hours_silent", silent).where(F.col("hours_silent") > hours)


def reading_anomalies(spark: SparkSession, root: str) -> DataFrame:
    """Readings more than four population standard deviations from their series mean.

    The statistics and the comparison read one stored copy of the decoded readings.
    """
    r = readings(spark, root).select("channel_id", "delivery_tag", "device_id", "metric", "ts", "value")
    r = stored(r, "readings")
    v = not_nan("value")
    stats = r.groupBy("device_id", "metric").agg(
        F.count(v).alias("_n"), F.avg(v).alias("_mean"), F.stddev_pop(v).alias("_sd")
    ).where((F.col("_n") >= ANOMALY_MIN_READINGS) & (F.col("_sd") > 0))
    joined = r.where(~F.isnan("value")).join(stats, ["device_id", "metric"])
    z = (F.col("value") - F.col("_mean")) / F.col("_sd")
    out = joined.where(F.abs(F.col("value") - F.col("_mean")) > ANOMALY_SIGMAS * F.col("_sd"))
    return out.select("channel_id", "delivery_tag", "device_id", "metric", "ts", "value", z.alias("zscore"))


def readings_hourly_by_account(spark: SparkSession, root: str) -> DataFrame:
    """Hourly reading counts and mean value per account and metric."""
    r = readings(spark, root)
    return r.groupBy("account_id", "metric", F.date_trunc("hour", "ts").alias("hour")).agg(
        F.count(F.lit(1)).alias("readings"), F.avg(not_nan("value")).alias("avg_value")
    )


def readings_moving_average(spark: SparkSession, root: str, window: int = MOVING_WINDOW) -> DataFrame:
    """Per device and metric, the mean of each reading and its ``window - 1`` predecessors.

    Computed per device and day, with the last readings of earlier days borrowed, so a
    device with a very large share of readings is still spread over many tasks. Decoded
    readings are stored once, as the blocks and what they borrow both read them.
    """
    r = readings(spark, root).select("channel_id", "delivery_tag", "device_id", "metric", "ts", "value")
    r = stored(r, "readings")
    return trailing_mean(
        r, ["device_id", "metric"], ["ts", "channel_id", "delivery_tag"], F.to_date("ts"),
        not_nan("value"), window - 1, "moving_avg",
    )


def device_hourly_pivot(spark: SparkSession, root: str) -> DataFrame:
    """One row per device and hour with each metric's mean in its own column."""
    r = readings(spark, root).where(F.col("metric").isin(PIVOT_METRICS))
    p = r.groupBy("device_id", F.date_trunc("hour", "ts").alias("hour")).pivot("metric", PIVOT_METRICS)
    return p.agg(F.avg(not_nan("value")))


def approx_distinct_devices_per_day(spark: SparkSession, root: str, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct reporting devices per day, from a HyperLogLog++ sketch."""
    r = readings(spark, root)
    return r.groupBy(F.to_date("ts").alias("day")).agg(
        F.approx_count_distinct("device_id", rsd).cast("double").alias("devices_est")
    )


def readings_quality_mix(spark: SparkSession, root: str) -> DataFrame:
    """Readings per writer version and quality; older versions read as the default GOOD."""
    r = readings(spark, root, with_tag=True)
    return r.groupBy("version_tag", "quality").agg(F.count(F.lit(1)).alias("readings"))
