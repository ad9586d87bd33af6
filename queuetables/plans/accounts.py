"""Account traffic: deliveries routed as ``acct.<account_id>.<suffix>``.

About a tenth of all deliveries carry one hot account. Every job counts per account
with a grouped aggregation first (Spark combines each map task's rows for the hot key
into one before the shuffle) and joins ``accounts`` only after that, so no join ever
sees the hot key more than once per group.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from queuetables.functions.routing import routing_account_id
from queuetables.sources import tables as S

TOP_ACCOUNTS = 10
HEAVY_HITTER_SHARE = 0.01


def account_traffic(spark: SparkSession, root: str) -> DataFrame:
    """Deliveries with an account routing key, with ``account_id`` parsed from it."""
    d = S.deliveries(spark, root).select("queue", "received_at", routing_account_id("routing_key").alias("account_id"))
    return d.where(F.col("account_id").isNotNull())


def account_activity_daily(spark: SparkSession, root: str) -> DataFrame:
    """Deliveries per account and day of receipt, repeated rows counted."""
    t = account_traffic(spark, root)
    return t.groupBy("account_id", F.to_date("received_at").alias("day")).agg(F.count(F.lit(1)).alias("deliveries"))


ACCOUNT_TRAFFIC_SQL = """
SELECT queue, received_at, CAST(regexp_extract(routing_key, '^acct\\.([0-9]+)\\.', 1) AS BIGINT) AS account_id
FROM deliveries WHERE regexp_matches(routing_key, '^acct\\.[0-9]+\\.')
"""

ACCOUNT_ACTIVITY_DAILY_SQL = f"""
WITH t AS ({ACCOUNT_TRAFFIC_SQL})
SELECT account_id, CAST(received_at AS DATE) AS day, count(*) AS deliveries FROM t GROUP BY 1, 2
"""


def _account_counts(spark: SparkSession, root: str) -> DataFrame:
    return account_traffic(spark, root).groupBy("account_id").agg(F.count(F.lit(1)).alias("deliveries"))


def top_accounts_by_volume(spark: SparkSession, root: str, k: int = TOP_ACCOUNTS) -> DataFrame:
    """The ``k`` accounts with the most deliveries; ties go to the smaller account id."""
    top = _account_counts(spark, root).orderBy(F.desc("deliveries"), "account_id").limit(k)
    w = Window.orderBy(F.desc("deliveries"), "account_id")
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "account_id", "deliveries")


TOP_ACCOUNTS_BY_VOLUME_SQL = f"""
WITH t AS ({ACCOUNT_TRAFFIC_SQL}), c AS (SELECT account_id, count(*) AS deliveries FROM t GROUP BY 1)
SELECT CAST(row_number() OVER (ORDER BY deliveries DESC, account_id) AS INTEGER) AS rank, account_id, deliveries
FROM c ORDER BY deliveries DESC, account_id LIMIT 10
"""


def approx_top_accounts(spark: SparkSession, root: str, share: float = HEAVY_HITTER_SHARE) -> DataFrame:
    """Accounts carrying at least ``share`` of account traffic, with their counts.

    Counts come from a map-side-combined aggregation, so they are exact and cost one
    pass; the threshold is a scalar subquery over the same traffic.
    """
    counts = _account_counts(spark, root)
    total = account_traffic(spark, root).select(F.count(F.lit(1))).scalar()
    return counts.where(F.col("deliveries") >= F.lit(share) * total).select(
        "account_id", F.col("deliveries").alias("est_deliveries")
    )


def approx_distinct_accounts_per_queue(spark: SparkSession, root: str, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct accounts per queue from a HyperLogLog++ sketch."""
    t = account_traffic(spark, root)
    return t.groupBy("queue").agg(F.approx_count_distinct("account_id", rsd).cast("double").alias("accounts_est"))


def orphan_account_refs(spark: SparkSession, root: str) -> DataFrame:
    """(queue, account id) pairs in traffic whose account no ``accounts`` row knows."""
    per_queue = account_traffic(spark, root).groupBy("queue", "account_id").agg(F.count(F.lit(1)).alias("deliveries"))
    known = S.table(spark, root, "accounts").select("account_id")
    return per_queue.join(known, "account_id", "left_anti").select("queue", "account_id", "deliveries")


ORPHAN_ACCOUNT_REFS_SQL = f"""
WITH t AS ({ACCOUNT_TRAFFIC_SQL})
SELECT queue, account_id, count(*) AS deliveries FROM t
WHERE account_id NOT IN (SELECT account_id FROM accounts) GROUP BY 1, 2
"""


def accounts_without_activity(spark: SparkSession, root: str) -> DataFrame:
    """Accounts that no delivery's routing key refers to."""
    seen = account_traffic(spark, root).select("account_id").distinct()
    accounts = S.table(spark, root, "accounts")
    return accounts.join(seen, "account_id", "left_anti").select(
        "account_id", "status", F.lower(F.trim("plan")).alias("plan")
    )


ACCOUNTS_WITHOUT_ACTIVITY_SQL = f"""
WITH t AS ({ACCOUNT_TRAFFIC_SQL})
SELECT account_id, status, lower(trim(plan)) AS plan FROM accounts
WHERE account_id NOT IN (SELECT account_id FROM t)
"""
