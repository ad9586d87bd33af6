"""Orders and billing: paid revenue, SKUs, invoices and correlation chains.

Paid orders are reduced to one row per order (its earliest PAID event) with a grouped
aggregation before anything else, so redeliveries, repeated rows and producer retries
count once. Joins with ``accounts`` happen after aggregating per account.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from queuetables.plans.common import decoded_records
from queuetables.sources import tables as S

# Order status symbols in the order of the OrderEvent enum.
ORDER_STATUS_ORDER = ["CREATED", "PAID", "SHIPPED", "DELIVERED", "CANCELLED", "REFUNDED"]
TOP_SKUS = 3
OVERDUE_AS_OF = dt.date(2026, 3, 30)
MAX_CHAIN_ROUNDS = 64


def order_events(spark: SparkSession, root: str) -> DataFrame:
    return decoded_records(spark, root, "orders.events")


def paid_orders(spark: SparkSession, root: str) -> DataFrame:
    """One row per order with a PAID event, taken from its earliest PAID event."""
    paid = order_events(spark, root).where(F.col("status") == "PAID")
    first = paid.groupBy("order_id").agg(
        F.min(F.struct("ts", "account_id", "amount_cents", "currency", "lines")).alias("p")
    )
    return first.select(
        "order_id", "p.ts", "p.account_id", "p.amount_cents",
        F.upper(F.trim("p.currency")).alias("currency"), "p.lines",
    )


def daily_order_revenue(spark: SparkSession, root: str) -> DataFrame:
    """Paid orders and paid cents per day and currency."""
    p = paid_orders(spark, root)
    return p.groupBy(F.to_date("ts").alias("day"), "currency").agg(
        F.count(F.lit(1)).alias("orders"), F.sum("amount_cents").alias("paid_cents")
    )


def revenue_by_plan_region(spark: SparkSession, root: str) -> DataFrame:
    """Paid revenue by currency, plan and region, with plan and currency subtotals."""
    per_account = paid_orders(spark, root).groupBy("currency", "account_id").agg(
        F.count(F.lit(1)).alias("orders"), F.sum("amount_cents").alias("paid_cents")
    )
    accounts = S.table(spark, root, "accounts").select(
        "account_id", F.lower(F.trim("plan")).alias("plan"), "region"
    )
    joined = per_account.join(accounts, "account_id", "left")
    rolled = joined.rollup("currency", "plan", "region").agg(
        F.sum("orders").alias("orders"), F.sum("paid_cents").alias("paid_cents"), F.grouping_id().alias("_gid")
    )
    level = F.when(F.col("_gid") == 0, 0).when(F.col("_gid") == 1, 1).when(F.col("_gid") == 3, 2)
    return rolled.where(F.col("_gid") != 7).select(
        level.cast("int").alias("level"), "currency", "plan", "region",
        F.col("orders").cast("bigint").alias("orders"), F.col("paid_cents").cast("bigint").alias("paid_cents"),
    )


def _paid_lines(spark: SparkSession, root: str) -> DataFrame:
    p = paid_orders(spark, root)
    return p.select("order_id", "ts", F.explode("lines").alias("line")).select(
        "order_id", "ts", "line.sku", "line.qty", "line.unit_cents"
    )


def sku_units_paid(spark: SparkSession, root: str) -> DataFrame:
    """Units and revenue per SKU over paid orders."""
    lines = _paid_lines(spark, root)
    per_order = lines.groupBy("sku", "order_id").agg(
        F.sum("qty").alias("units"), F.sum(F.col("qty") * F.col("unit_cents")).alias("revenue_cents")
    )
    return per_order.groupBy("sku").agg(
        F.count(F.lit(1)).alias("orders"),
        F.sum("units").cast("bigint").alias("units"),
        F.sum("revenue_cents").cast("bigint").alias("revenue_cents"),
    )


def top_skus_daily(spark: SparkSession, root: str, k: int = TOP_SKUS) -> DataFrame:
    """The ``k`` SKUs with the most units in paid orders of each day."""
    units = _paid_lines(spark, root).groupBy(F.to_date("ts").alias("day"), "sku").agg(
        F.sum("qty").cast("bigint").alias("units")
    )
    w = Window.partitionBy("day").orderBy(F.desc("units"), "sku")
    ranked = units.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
    return ranked.select("day", F.col("rank").cast("int").alias("rank"), "sku", "units")


# ----------------------------------------------------------------------- billing


def billing_events(spark: SparkSession, root: str) -> DataFrame:
    """Decoded billing events, each message once, with ``kind`` trimmed and upper-cased."""
    b = decoded_records(spark, root, "billing.events", once=True)
    return b.withColumn("kind", F.upper(F.trim("kind")))


def billing_daily_totals(spark: SparkSession, root: str) -> DataFrame:
    """Billing events, distinct invoices and amounts per day and kind."""
    b = billing_events(spark, root)
    return b.groupBy(F.to_date("ts").alias("day"), "kind").agg(
        F.count(F.lit(1)).alias("events"),
        F.count_distinct("invoice_id").alias("invoices"),
        F.sum("amount").cast("decimal(18,2)").alias("amount"),
    )


def overdue_invoices(spark: SparkSession, root: str, as_of: dt.date = OVERDUE_AS_OF) -> DataFrame:
    """Invoices issued and neither paid nor voided, due before ``as_of``."""
    b = billing_events(spark, root)
    issued = F.col("kind") == "ISSUED"
    per_invoice = b.groupBy("invoice_id").agg(
        F.min(F.when(issued, F.struct("ts", "account_id", "amount", "due_date"))).alias("issue"),
        F.bool_or(F.col("kind").isin("PAID", "VOIDED")).alias("settled"),
    )
    open_ = per_invoice.where(F.col("issue").isNotNull() & ~F.col("settled"))
    out = open_.select("invoice_id", "issue.account_id", "issue.amount", "issue.due_date")
    out = out.where(F.col("due_date") < F.lit(as_of))
    return out.withColumn("days_overdue", F.datediff(F.lit(as_of), F.col("due_date")).cast("int"))


# ---------------------------------------------------------------- correlation chains


def correlation_chains(spark: SparkSession, root: str) -> DataFrame:
    """Each order or billing message's chain of correlation ids, back to its root.

    Pointer doubling: every round replaces each message's ancestor by the ancestor's
    ancestor, so a chain of length d is resolved in about log2(d) joins. Each round's
    result is checkpointed to cut the lineage.
    """
    d = S.deliveries(spark, root).where(F.col("queue").isin("orders.events", "billing.events"))
    msgs = (
        d.select("queue", F.col("props.message_id").alias("message_id"), F.col("props.correlation_id").alias("corr"))
        .where(F.col("message_id").isNotNull())
        .groupBy("queue", "message_id")
        .agg(F.min("corr").alias("corr"))
    )
    ids = msgs.select("queue", F.col("message_id").alias("corr"), F.lit(True).alias("_exists"))
    linked = msgs.join(ids, ["queue", "corr"], "left")
    has_parent = F.col("_exists").isNotNull()
    state = linked.select(
        "queue", "message_id",
        F.when(has_parent, F.col("corr")).otherwise(F.col("message_id")).alias("anc"),
        F.when(has_parent, 1).otherwise(0).alias("depth"),
        (~has_parent).alias("done"),
    )
    state = S.checkpoint(state)
    for _ in range(MAX_CHAIN_ROUNDS):
        if state.where(~F.col("done")).limit(1).count() == 0:
            break
        step = state.select(
            "queue", F.col("message_id").alias("anc"), F.col("anc").alias("_anc2"),
            F.col("depth").alias("_d2"), F.col("done").alias("_done2"),
        )
        pending = state.where(~F.col("done")).join(step, ["queue", "anc"]).select(
            "queue", "message_id", F.col("_anc2").alias("anc"),
            (F.col("depth") + F.col("_d2")).alias("depth"), F.col("_done2").alias("done"),
        )
        state = S.checkpoint(state.where("done").unionByName(pending))
    else:
        raise RuntimeError("correlation chains did not resolve; the ids form a cycle")
    roots = msgs.select("queue", F.col("message_id").alias("anc"), F.col("corr").alias("_root_corr"))
    return state.join(roots, ["queue", "anc"]).select(
        "queue", "message_id", F.col("anc").alias("root_id"), F.col("depth").cast("int").alias("depth"),
        F.col("_root_corr").isNotNull().alias("broken"),
    )


CORRELATION_CHAINS_SQL = """
WITH RECURSIVE m AS (
  SELECT queue, props.message_id AS message_id, min(props.correlation_id) AS corr FROM deliveries
  WHERE queue IN ('orders.events', 'billing.events') AND props.message_id IS NOT NULL GROUP BY 1, 2
), p AS (
  SELECT m.queue, m.message_id, m.corr,
         CASE WHEN EXISTS (SELECT 1 FROM m m2 WHERE m2.queue = m.queue AND m2.message_id = m.corr)
              THEN m.corr END AS parent
  FROM m
), walk AS (
  SELECT queue, message_id, message_id AS cur, parent, 0 AS depth FROM p
  UNION ALL
  SELECT w.queue, w.message_id, p.message_id, p.parent, w.depth + 1
  FROM walk w JOIN p ON p.queue = w.queue AND p.message_id = w.parent
)
SELECT w.queue, w.message_id, w.cur AS root_id, CAST(w.depth AS INTEGER) AS depth, p.corr IS NOT NULL AS broken
FROM walk w JOIN p ON p.queue = w.queue AND p.message_id = w.cur
WHERE w.parent IS NULL
"""


def order_event_retries(spark: SparkSession, root: str) -> DataFrame:
    """Per day, order events sent more than once under different message ids (producer retries).

    An order event is (order_id, status, ts); redeliveries and repeated rows share a
    message id and do not count as retries.
    """
    e = order_events(spark, root).where(F.col("message_id").isNotNull())
    per_event = e.groupBy("order_id", "status", "ts").agg(F.count_distinct("message_id").alias("ids"))
    return per_event.groupBy(F.to_date("ts").alias("day")).agg(
        F.count(F.lit(1)).alias("events"),
        F.count_if(F.col("ids") > 1).alias("retried"),
        F.sum(F.col("ids") - 1).cast("bigint").alias("extra_messages"),
    )
