"""Which page led to an order: the orders and pageviews streams, joined as of each order."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from queuetables.operators.asof import as_of_join
from queuetables.plans.ingest import ingest_orders, ingest_pageviews
from queuetables.sources import tables as S


def attributed(orders: DataFrame, pageviews: DataFrame) -> DataFrame:
    """Each created order with the page its account viewed last before it.

    An order counts from its earliest CREATED event. Repeated rows of either table change nothing.
    """
    first = F.min(F.struct("ts", "account_id", "amount_cents", "currency")).alias("o")
    created = orders.where(F.col("status") == "CREATED").groupBy("order_id").agg(first)
    created = created.select(
        "order_id", "o.account_id", F.col("o.ts").alias("ordered_at"), "o.amount_cents", F.upper(F.trim("o.currency")).alias("currency")
    )
    views = pageviews.withColumnRenamed("ts", "viewed_at")
    return as_of_join(created, views, ["account_id"], "ordered_at", "viewed_at", ["session_id", "page", "referrer"])


def order_attribution(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Read both queues as streams, each into its own table, and attribute all orders so far.

    A late message of either queue changes the orders it belongs to, however late it is. With the same
    ``out`` folder, a later call takes what has landed since.
    """
    out = out or S.work_dir(spark, "order_attribution")
    orders = ingest_orders(spark, root, os.path.join(out, "orders"))
    return attributed(orders, ingest_pageviews(spark, root, os.path.join(out, "pageviews")))
