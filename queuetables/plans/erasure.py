"""Erasing closed accounts from the landed messages and the publish log.

Both tables are written anew, without the rows that name a closed account, and the tables read are left
as they are. The report is written last, after a check of what stayed: a folder whose report is complete
holds two complete tables, and any other is a run that failed and can be ignored.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from queuetables.functions.routing import routing_account_id
from queuetables.plans.decoding import decoder_for, settings_by_queue
from queuetables.sources import tables as S

AUDIT_QUEUE = "audit.raw"
REPORT = "account_id bigint, deliveries_erased bigint, log_rows_erased bigint"


def routed_account() -> Column:
    """The account in ``acct.<account>.<anything>``, if its digits are written without leading zeros."""
    account = routing_account_id("routing_key")
    return F.when(F.startswith("routing_key", F.concat(F.lit("acct."), account.cast("string"), F.lit("."))), account)


def audited_account() -> Column:
    """The first number after the word account in an audit message, whether or not its JSON is sound."""
    text = F.decode("body", "ISO-8859-1")  # keeps every byte, so that none can end the search
    return F.regexp_extract(text, "account[^0-9]*+([0-9]+)", 1).try_cast("bigint")


def with_accounts(spark: SparkSession, root: str, deliveries: DataFrame) -> DataFrame:
    """``deliveries`` with the accounts that their routing key and their body name, as ``_routed`` and ``_held``."""
    settings, subjects = settings_by_queue(spark, root), S.subjects_from_rows(S.schema_rows(spark, root))
    rows = deliveries.withColumn("_routed", routed_account())
    parts, own = [], []
    for queue, setting in settings.items():
        mine = rows.where(F.col("queue") == queue)
        if queue == AUDIT_QUEUE:
            parts.append(mine.withColumn("_held", audited_account()))
        elif setting["payload_format"] not in ("raw", "text"):
            decoded = decoder_for(setting, subjects)(mine)
            if "account_id" not in decoded.schema["value"].dataType.names:
                continue
            parts.append(decoded.select(*rows.columns, F.col("value.account_id").alias("_held")))
        else:
            continue
        own.append(queue)
    out = rows.where(F.col("queue").isNull() | ~F.col("queue").isin(own)).withColumn("_held", F.lit(None).cast("bigint"))
    for part in parts:
        out = out.unionByName(part)
    return out


def with_closed(rows: DataFrame, closed: DataFrame, accounts: list[str]) -> DataFrame:
    """``rows`` with ``_closed``, the closed ones of the accounts in these columns, which go.

    Spark sends the closed accounts to every task if they are few, and else splits an account with very many rows.
    """
    for name in accounts:
        rows = rows.join(closed.select(F.col("account_id").alias(f"{name}_closed")), F.col(name) == F.col(f"{name}_closed"), "left")
    found = F.array_distinct(F.array_compact(F.array(*[f"{name}_closed" for name in accounts])))
    return rows.withColumn("_closed", found).drop(*accounts, *[f"{name}_closed" for name in accounts])


def erase_accounts(spark: SparkSession, root: str, closed: DataFrame, out: str) -> DataFrame:
    """Write ``deliveries`` and ``publish_log`` of the folder ``root`` to ``out`` without rows naming ``closed`` accounts.

    ``closed`` has one row for each ``account_id``. A delivery names the accounts in its routing key and its body; a log
    row those in its routing key and in the deliveries of its message. Rows that stay are unchanged, repeated ones
    included. Returns and stores, for each account, how many rows of each table named it.
    """
    deliveries, log = S.deliveries(spark, root), S.table(spark, root, "publish_log")

    marked = with_closed(with_accounts(spark, root, deliveries), closed, ["_routed", "_held"])
    marked.where(F.size("_closed") == 0).select(deliveries.columns).write.parquet(os.path.join(out, "deliveries.parquet"))
    erased = marked.where(F.size("_closed") > 0)
    erased = erased.select("queue", F.col("props.message_id").alias("message_id"), F.explode("_closed").alias("account_id"))
    by_message = S.stored(erased.groupBy("queue", "message_id", "account_id").agg(F.count("*").alias("n")), "erased-messages")

    named = by_message.where("message_id is not null").select("queue", "message_id", "account_id")
    log_rows = with_closed(log.withColumn("_routed", routed_account()), closed, ["_routed"])
    stays = log_rows.where(F.size("_closed") == 0).join(named, ["queue", "message_id"], "left_anti")
    stays.select(log.columns).write.parquet(os.path.join(out, "publish_log.parquet"))

    # Equal log rows are counted first, so that each account's total needs few rows however often it occurs.
    routed = F.try_element_at("_closed", F.lit(1)).alias("routed")
    counted = log_rows.groupBy("queue", "message_id", routed).agg(F.count("*").alias("n"))
    by_routing = counted.where("routed is not null").select(F.col("routed").alias("account_id"), "n")
    others = counted.join(named, ["queue", "message_id"]).where(~F.col("routed").eqNullSafe(F.col("account_id")))
    in_log = by_routing.unionByName(others.select("account_id", "n")).groupBy("account_id").agg(F.sum("n").alias("log_rows_erased"))
    landed = by_message.groupBy("account_id").agg(F.sum("n").alias("deliveries_erased"))
    report = closed.join(landed, "account_id", "left").join(in_log, "account_id", "left").na.fill(0)

    require_erased(spark, root, out, closed)
    path = os.path.join(out, "report")
    report.select("account_id", "deliveries_erased", "log_rows_erased").write.parquet(path)
    return spark.read.schema(REPORT).parquet(path)


def require_erased(spark: SparkSession, root: str, out: str, closed: DataFrame) -> None:
    """Raise if a row of the tables in ``out`` names a ``closed`` account; ``root`` holds the queues' settings."""
    rows = with_accounts(spark, root, S.deliveries(spark, out)).select("_routed", "_held")
    log = S.table(spark, out, "publish_log").select(routed_account().alias("_routed"), F.lit(None).cast("bigint").alias("_held"))
    named = rows.union(log).select(F.explode(F.array("_routed", "_held")).alias("account_id")).distinct()
    left = named.join(closed, "account_id", "left_semi").count()
    if left:
        raise RuntimeError(f"{left} closed accounts are still named in {out}")


def erase_closed_accounts(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Erase all closed accounts; per closed account, the deliveries and log rows that named it.

    The tables without them lie in ``out``, a folder that must not hold an earlier run.
    """
    accounts = S.table(spark, root, "accounts").where("status = 'closed' and account_id is not null")
    closed = S.stored(accounts.select("account_id").distinct(), "closed-accounts")
    return erase_accounts(spark, root, closed, out or S.work_dir(spark, "erase_closed_accounts"))
