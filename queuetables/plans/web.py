"""Pageviews from web.sessions: bounce rates and the busiest pages of each day."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from queuetables.plans.common import decoded_records

TOP_PAGES = 3


def pageviews(spark: SparkSession, root: str) -> DataFrame:
    """Decoded pageviews, each message once."""
    return decoded_records(spark, root, "web.sessions", once=True)


def bounce_rate_by_page(spark: SparkSession, root: str) -> DataFrame:
    """Views, bounced views and bounce share per page."""
    p = pageviews(spark, root)
    out = p.groupBy("page").agg(F.count(F.lit(1)).alias("views"), F.count_if("bounced").alias("bounced"))
    return out.withColumn("bounce_rate", F.col("bounced") / F.col("views"))


def top_pages_daily(spark: SparkSession, root: str, k: int = TOP_PAGES) -> DataFrame:
    """The ``k`` pages with the most distinct sessions each day."""
    p = pageviews(spark, root)
    per_page = p.groupBy(F.to_date("ts").alias("day"), "page").agg(F.count_distinct("session_id").alias("sessions"))
    w = Window.partitionBy("day").orderBy(F.desc("sessions"), "page")
    ranked = per_page.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
    return ranked.select("day", F.col("rank").cast("int").alias("rank"), "page", "sessions")
