"""Application logs (app.logs, text) and audit events (audit.raw, JSON in raw bodies).

Log lines are decoded leniently, so bad bytes never stop a job. A line parses when,
after leading white space and a byte-order mark, it starts with
``YYYY-MM-DDTHH:MM:SS.fffZ <LEVEL> [<service>]``. Audit bodies are parsed with
``try_parse_json`` into a VARIANT, which keeps JSON types so that only real strings
and integers are accepted.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from queuetables.operators import decode as D
from queuetables.operators import dedupe as DD
from queuetables.sources import tables as S

# Line header: time, white space, level word, white space, [service], then the message.
LOG_LINE_PATTERN = r"^(\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}\.\d{3}Z)\s+([A-Za-z]+)\s+\[([^\]]*)\]([^\r\n]*)"
LEADING_BLANKS = "^[\\s\\x{FEFF}]+"
SEARCH_WORD = "broker"
TOP_TEMPLATES = 20
BURST_WINDOW = "10 minutes"
BURST_MIN_FAILURES = 5


def log_lines(spark: SparkSession, root: str) -> DataFrame:
    """app.logs deliveries decoded as text (lenient), repeated rows kept."""
    d = S.deliveries(spark, root, "app.logs").select("channel_id", "delivery_tag", "received_at", "body")
    return D.decode_text(d).where(F.col("error_code").isNull()).withColumnRenamed("value", "line")


def parsed_log_lines(spark: SparkSession, root: str) -> DataFrame:
    """Log lines with ``time``, ``level``, ``service`` and ``message`` (null when unparsed)."""
    lines = log_lines(spark, root)
    text = F.regexp_replace("line", LEADING_BLANKS, "")
    parts = {i: F.regexp_extract(text, LOG_LINE_PATTERN, i) for i in range(1, 5)}
    matched = text.rlike(LOG_LINE_PATTERN)
    time = F.try_to_timestamp(parts[1], F.lit("yyyy-MM-dd'T'HH:mm:ss.SSS'Z'"))
    ok = matched & time.isNotNull()
    level = F.upper(parts[2])
    return lines.select(
        "channel_id", "delivery_tag", "line",
        F.when(ok, time).alias("time"),
        F.when(ok, F.when(level == "WARNING", "WARN").otherwise(level)).alias("level"),
        F.when(ok, parts[3]).alias("service"),
        F.when(ok, F.regexp_replace(parts[4], r"^\s+|\s+$", "")).alias("message"),
    )


def app_log_level_counts(spark: SparkSession, root: str) -> DataFrame:
    """Log lines per hour, service and level; unparsed lines in one all-null row."""
    p = parsed_log_lines(spark, root)
    return p.groupBy(F.date_trunc("hour", "time").alias("hour"), "service", "level").agg(
        F.count(F.lit(1)).alias("lines")
    )


def app_log_error_templates(spark: SparkSession, root: str, k: int = TOP_TEMPLATES) -> DataFrame:
    """The ``k`` most frequent ERROR message templates, numbers and ids masked."""
    p = parsed_log_lines(spark, root).where(F.col("level") == "ERROR")
    tokens = F.filter(F.split("message", r"\s+"), lambda t: t != "")
    masked = F.transform(tokens, lambda t: F.when(t.rlike("[0-9]"), F.lit("#")).otherwise(t))
    t = p.withColumn("template", F.array_join(masked, " "))
    counts = t.groupBy("template").agg(F.count(F.lit(1)).alias("lines"), F.min("time").alias("first_seen"))
    top = counts.orderBy(F.desc("lines"), "template").limit(k)
    w = Window.orderBy(F.desc("lines"), "template")
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "template", "lines", "first_seen")


def app_log_search(spark: SparkSession, root: str, word: str = SEARCH_WORD) -> DataFrame:
    """Log lines that contain ``word``, ignoring case."""
    lines = log_lines(spark, root)
    return lines.where(F.lower("line").contains(word.lower())).select("channel_id", "delivery_tag", "line")


# ------------------------------------------------------------------------- audit


def audit_events(spark: SparkSession, root: str) -> DataFrame:
    """audit.raw messages, each once, whose body is a JSON object with string action and at."""
    d = S.deliveries(spark, root, "audit.raw").withColumn("message_id", F.col("props.message_id"))
    d = DD.first_landings(d, carry=["body"])
    text = F.try_validate_utf8(F.col("body").cast("string"))
    v = F.try_parse_json(text)
    action = F.try_variant_get(v, "$.action", "string")
    at = F.try_variant_get(v, "$.at", "string")

    def kind(path):
        return F.schema_of_variant(F.try_variant_get(v, path, "variant"))

    parsed = d.select(
        "message_id", "channel_id", "delivery_tag",
        F.when(F.schema_of_variant(v).startswith("OBJECT"), F.lit(True)).alias("_obj"),
        F.when(kind("$.action") == "STRING", action).alias("_action"),
        F.when((kind("$.at") == "STRING") & at.endswith("Z"), F.try_to_timestamp(at)).alias("at"),
        F.when(kind("$.account_id").isin("TINYINT", "SMALLINT", "INT", "BIGINT"),
               F.try_variant_get(v, "$.account_id", "bigint")).alias("account_id"),
    )
    ok = F.col("_obj") & F.col("_action").isNotNull() & F.col("at").isNotNull()
    return parsed.where(ok).select(
        "message_id", "channel_id", "delivery_tag", F.lower(F.trim("_action")).alias("action"), "at", "account_id"
    )


def audit_action_counts(spark: SparkSession, root: str) -> DataFrame:
    """Audit events per day and action, spellings folded together."""
    a = audit_events(spark, root)
    return a.groupBy(F.to_date("at").alias("day"), "action").agg(F.count(F.lit(1)).alias("events"))


def failed_login_bursts(spark: SparkSession, root: str) -> DataFrame:
    """Accounts with five or more failed logins in one 10-minute window."""
    a = audit_events(spark, root).where((F.col("action") == "login_failed") & F.col("account_id").isNotNull())
    w = a.groupBy("account_id", F.window("at", BURST_WINDOW).alias("w")).agg(F.count(F.lit(1)).alias("failures"))
    return w.where(F.col("failures") >= BURST_MIN_FAILURES).select(
        "account_id", F.col("w.start").alias("window_start"), "failures"
    )
