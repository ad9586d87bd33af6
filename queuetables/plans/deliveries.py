"""Delivery health: duplicates, redeliveries, gaps, publish-to-landing checks, volumes.

These jobs read only envelopes and lengths, never decode bodies, and every one of them
is a grouped aggregation (combined map-side) or a join of pre-aggregated sides. The
``*_SQL`` constants state the same results in DuckDB SQL over the tables as views; the
tests compare the two.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from queuetables.operators import dedupe as DD
from queuetables.operators import decode as D
from queuetables.operators.sequence import nearest_rank_percentiles, with_previous
from queuetables.sources import tables as S

# Tags per block when walking a channel's tag sequence; a block is one window task.
TAG_BLOCK = 1_000_000
OVERSIZED_BYTES = 16 * 1024


def _micros(c: str) -> F.Column:
    return F.unix_micros(F.col(c))


def dedupe_redeliveries(spark: SparkSession, root: str) -> DataFrame:
    """One row per message, from its first landing, with its number of distinct copies."""
    d = S.deliveries(spark, root).select("queue", "props", "channel_id", "delivery_tag", "received_at")
    return DD.first_landings(d, with_copies=True)


DEDUPE_REDELIVERIES_SQL = """
WITH d AS (
  SELECT DISTINCT queue, props.message_id AS message_id, channel_id, delivery_tag, received_at FROM deliveries
), k AS (
  SELECT *, CASE WHEN message_id IS NULL THEN channel_id END AS kc,
            CASE WHEN message_id IS NULL THEN delivery_tag END AS kt FROM d
), r AS (
  SELECT *, row_number() OVER (PARTITION BY queue, message_id, kc, kt
                               ORDER BY received_at, channel_id, delivery_tag) AS rn,
            count(*) OVER (PARTITION BY queue, message_id, kc, kt) AS copies
  FROM k
)
SELECT queue, message_id, channel_id, delivery_tag, received_at, CAST(copies AS INTEGER) AS copies
FROM r WHERE rn = 1
"""


def delivery_duplication_report(spark: SparkSession, root: str) -> DataFrame:
    """Per queue: messages with an id, how many landed twice or more, and the extra copies."""
    m = dedupe_redeliveries(spark, root)
    has_id = F.col("message_id").isNotNull()
    dup = has_id & (F.col("copies") >= 2)
    return m.groupBy("queue").agg(
        F.count_if(has_id).alias("messages"),
        F.count_if(dup).alias("duplicated"),
        F.coalesce(F.sum(F.when(dup, F.col("copies") - 1)), F.lit(0)).cast("bigint").alias("extra_copies"),
        F.count_if(~has_id).alias("without_id"),
    )


DELIVERY_DUPLICATION_REPORT_SQL = f"""
WITH m AS ({DEDUPE_REDELIVERIES_SQL})
SELECT queue,
       count(*) FILTER (WHERE message_id IS NOT NULL) AS messages,
       count(*) FILTER (WHERE message_id IS NOT NULL AND copies >= 2) AS duplicated,
       CAST(coalesce(sum(copies - 1) FILTER (WHERE message_id IS NOT NULL AND copies >= 2), 0) AS BIGINT) AS extra_copies,
       count(*) FILTER (WHERE message_id IS NULL) AS without_id
FROM m GROUP BY queue
"""


def redelivery_rate_daily(spark: SparkSession, root: str) -> DataFrame:
    """Per queue and day of receipt, the share of deliveries flagged redelivered."""
    d = DD.distinct_deliveries(S.deliveries(spark, root), ["queue", "received_at", "redelivered"])
    out = d.groupBy("queue", F.to_date("received_at").alias("day")).agg(
        F.count(F.lit(1)).alias("deliveries"), F.count_if("redelivered").alias("redelivered")
    )
    return out.withColumn("rate", F.col("redelivered") / F.col("deliveries"))


REDELIVERY_RATE_DAILY_SQL = """
WITH d AS (SELECT DISTINCT channel_id, delivery_tag, queue, received_at, redelivered FROM deliveries)
SELECT queue, CAST(received_at AS DATE) AS day, count(*) AS deliveries,
       count(*) FILTER (WHERE redelivered) AS redelivered,
       (count(*) FILTER (WHERE redelivered))::DOUBLE / count(*) AS rate
FROM d GROUP BY 1, 2
"""


def redelivery_lag(spark: SparkSession, root: str) -> DataFrame:
    """Per queue, how long after a message's first landing its redelivered copies came."""
    d = DD.distinct_deliveries(
        S.deliveries(spark, root).withColumn("message_id", F.col("props.message_id")),
        ["queue", "message_id", "received_at", "redelivered"],
    ).where(F.col("message_id").isNotNull())
    first = d.groupBy("queue", "message_id").agg(F.min("received_at").alias("first_at"))
    late = (
        d.where("redelivered")
        .join(first, ["queue", "message_id"])
        .where(F.col("received_at") > F.col("first_at"))
        .withColumn("lag_s", (_micros("received_at") - _micros("first_at")) / F.lit(1e6))
    )
    p = nearest_rank_percentiles(late, "queue", "lag_s", [50])
    return p.select(
        "queue", F.col("n").alias("redeliveries"), F.col("p50").alias("p50_lag_s"), F.col("max").alias("max_lag_s")
    )


REDELIVERY_LAG_SQL = """
WITH d AS (SELECT DISTINCT channel_id, delivery_tag, queue, props.message_id AS message_id, received_at, redelivered
           FROM deliveries WHERE props.message_id IS NOT NULL),
f AS (SELECT queue, message_id, min(received_at) AS first_at FROM d GROUP BY 1, 2),
l AS (SELECT d.queue, (epoch_us(d.received_at) - epoch_us(f.first_at)) / 1e6 AS lag_s
      FROM d JOIN f USING (queue, message_id) WHERE d.redelivered AND d.received_at > f.first_at)
SELECT queue, count(*) AS redeliveries, quantile_disc(lag_s, 0.5) AS p50_lag_s, max(lag_s) AS max_lag_s
FROM l GROUP BY queue
"""


def message_gap_detection(spark: SparkSession, root: str) -> DataFrame:
    """Runs of delivery tags missing inside each channel (tags start at 1)."""
    d = DD.distinct_deliveries(S.deliveries(spark, root), ["queue"])
    prev = with_previous(
        d, ["channel_id"], "delivery_tag", F.floor(F.col("delivery_tag") / TAG_BLOCK), ["delivery_tag"]
    )
    prev_tag = F.coalesce(F.col("prev_delivery_tag"), F.lit(0))
    gaps = prev.where(F.col("delivery_tag") - prev_tag > 1)
    return gaps.select(
        "channel_id",
        "queue",
        (prev_tag + 1).alias("first_missing"),
        (F.col("delivery_tag") - 1).alias("last_missing"),
        (F.col("delivery_tag") - 1 - prev_tag).alias("missing"),
    )


MESSAGE_GAP_DETECTION_SQL = """
WITH d AS (SELECT DISTINCT channel_id, delivery_tag, queue FROM deliveries),
p AS (SELECT *, coalesce(lag(delivery_tag) OVER (PARTITION BY channel_id ORDER BY delivery_tag), 0) AS prev FROM d)
SELECT channel_id, queue, prev + 1 AS first_missing, delivery_tag - 1 AS last_missing,
       delivery_tag - 1 - prev AS missing
FROM p WHERE delivery_tag - prev > 1
"""


def _published(spark: SparkSession, root: str) -> DataFrame:
    return S.table(spark, root, "publish_log").groupBy("queue", "message_id").agg(
        F.min("published_at").alias("first_published"),
        F.count(F.lit(1)).cast("int").alias("log_rows"),
        F.max("confirmed").alias("confirmed"),
    )


def _landed(spark: SparkSession, root: str) -> DataFrame:
    d = S.deliveries(spark, root).select("queue", F.col("props.message_id").alias("message_id"), "received_at")
    return d.where(F.col("message_id").isNotNull()).groupBy("queue", "message_id").agg(
        F.min("received_at").alias("first_received")
    )


def publish_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    """Messages the producers published that never landed."""
    return _published(spark, root).join(_landed(spark, root), ["queue", "message_id"], "left_anti")


PUBLISH_RECONCILIATION_SQL = """
WITH p AS (SELECT queue, message_id, min(published_at) AS first_published, CAST(count(*) AS INTEGER) AS log_rows,
                  bool_or(confirmed) AS confirmed
           FROM publish_log GROUP BY 1, 2)
SELECT * FROM p
WHERE NOT EXISTS (SELECT 1 FROM deliveries d WHERE d.queue = p.queue AND d.props.message_id = p.message_id)
"""


def queue_backlog_hourly(spark: SparkSession, root: str) -> DataFrame:
    """Per queue and hour, published messages still waiting to land: at most, and at the hour's end.

    Changes are summed within each minute first, so no task handles all messages of a
    queue; what carries over from minute to minute is summed over one row per minute.
    """
    m = _published(spark, root).join(_landed(spark, root), ["queue", "message_id"], "left")
    waits = F.col("first_received").isNull() | (F.col("first_received") > F.col("first_published"))

    def change(at: str, step: int) -> F.Column:
        return F.struct(
            F.col(at).alias("at"), F.when(waits, step).otherwise(0).alias("step"),
            F.lit(int(step > 0)).alias("published"), F.lit(int(step < 0)).alias("landed"),
        )

    changes = m.select("queue", F.inline(F.array(change("first_published", 1), change("first_received", -1))))
    changes = changes.where(F.col("at").isNotNull()).withColumn("minute", F.date_trunc("minute", "at"))
    level = F.sum("step").over(Window.partitionBy("queue", "minute").orderBy("at"))
    minutes = changes.withColumn("level", level).groupBy("queue", "minute").agg(
        F.sum("step").alias("step"), F.max("level").alias("peak"), F.min("at").alias("first_at"),
        F.sum("published").alias("published"), F.sum("landed").alias("landed"),
    )
    hour = F.date_trunc("hour", "minute")
    after = F.sum("step").over(Window.partitionBy("queue").orderBy("minute"))
    minutes = minutes.withColumn("hour", hour).withColumn("after", after)
    before = F.col("after") - F.col("step")
    # messages that waited before a minute also did in its hour, unless the hour begins with the change
    peak = F.greatest(before + F.col("peak"), F.when(F.col("first_at") > F.col("hour"), before))
    hours = minutes.groupBy("queue", "hour").agg(
        F.sum("published").alias("published"), F.sum("landed").alias("landed"),
        F.max(peak).alias("peak_waiting"), F.max_by("after", "minute").alias("waiting_at_end"),
    )
    per_queue = Window.partitionBy("queue")
    hours = hours.withColumn("_from", F.min(F.when(F.col("published") > 0, F.col("hour"))).over(per_queue))
    hours = hours.withColumn("_next", F.lead("hour").over(per_queue.orderBy("hour"))).where("hour >= _from")
    # hours without changes repeat the level that the last one left
    until = F.coalesce(F.col("_next") - F.expr("interval 1 hour"), F.col("hour"))
    filled = hours.withColumn("_hour", F.explode(F.sequence("hour", until, F.expr("interval 1 hour"))))
    own = F.col("_hour") == F.col("hour")
    return filled.select(
        "queue", F.col("_hour").alias("hour"),
        F.when(own, F.col("published")).otherwise(0).alias("published"),
        F.when(own, F.col("landed")).otherwise(0).alias("landed"),
        F.when(own, F.col("peak_waiting")).otherwise(F.col("waiting_at_end")).alias("peak_waiting"),
        "waiting_at_end",
    )


QUEUE_BACKLOG_HOURLY_SQL = """
WITH p AS (SELECT queue, message_id, min(published_at) AS pub FROM publish_log GROUP BY 1, 2),
l AS (SELECT queue, props.message_id AS message_id, min(received_at) AS rec FROM deliveries
      WHERE props.message_id IS NOT NULL GROUP BY 1, 2),
m AS (SELECT p.queue, pub, rec FROM p LEFT JOIN l USING (queue, message_id)),
span AS (SELECT queue, date_trunc('hour', min(pub)) AS a,
                date_trunc('hour', greatest(max(pub), coalesce(max(rec), max(pub)))) AS b FROM m GROUP BY 1),
h AS (SELECT queue, unnest(generate_series(a, b, INTERVAL 1 HOUR)) AS hour FROM span),
steps AS (SELECT queue, hour AS moment, 0 AS step, 0 AS published, 0 AS landed FROM h
          UNION ALL SELECT queue, pub, CASE WHEN rec <= pub THEN 0 ELSE 1 END, 1, 0 FROM m
          UNION ALL SELECT queue, rec, CASE WHEN rec <= pub THEN 0 ELSE -1 END, 0, 1 FROM m WHERE rec IS NOT NULL),
levels AS (SELECT *, sum(step) OVER (PARTITION BY queue ORDER BY moment) AS waiting FROM steps)
SELECT h.queue, h.hour, CAST(sum(published) AS BIGINT) AS published, CAST(sum(landed) AS BIGINT) AS landed,
       CAST(max(waiting) AS BIGINT) AS peak_waiting, CAST(arg_max(waiting, moment) AS BIGINT) AS waiting_at_end
FROM h JOIN levels v ON v.queue = h.queue AND date_trunc('hour', v.moment) = h.hour
GROUP BY 1, 2
"""


def _latencies(spark: SparkSession, root: str) -> DataFrame:
    both = _published(spark, root).join(_landed(spark, root), ["queue", "message_id"])
    return both.withColumn("latency_ms", (_micros("first_received") - _micros("first_published")) / F.lit(1000.0))


def end_to_end_latency(spark: SparkSession, root: str) -> DataFrame:
    """Exact publish-to-landing latency percentiles per queue (nearest rank)."""
    p = nearest_rank_percentiles(_latencies(spark, root), "queue", "latency_ms", [50, 95, 99])
    return p.select(
        "queue", F.col("n").alias("messages"),
        F.col("p50").alias("p50_ms"), F.col("p95").alias("p95_ms"), F.col("p99").alias("p99_ms"),
        F.col("max").alias("max_ms"),
    )


END_TO_END_LATENCY_SQL = """
WITH p AS (SELECT queue, message_id, min(published_at) AS pub FROM publish_log GROUP BY 1, 2),
l AS (SELECT queue, props.message_id AS message_id, min(received_at) AS rec FROM deliveries
      WHERE props.message_id IS NOT NULL GROUP BY 1, 2),
x AS (SELECT queue, (epoch_us(rec) - epoch_us(pub)) / 1000.0 AS ms FROM p JOIN l USING (queue, message_id))
SELECT queue, count(*) AS messages, quantile_disc(ms, 0.5) AS p50_ms, quantile_disc(ms, 0.95) AS p95_ms,
       quantile_disc(ms, 0.99) AS p99_ms, max(ms) AS max_ms
FROM x GROUP BY queue
"""


def approx_latency_percentiles(spark: SparkSession, root: str, accuracy: int = 10_000) -> DataFrame:
    """Approximate latency percentiles per queue from a mergeable quantile sketch."""
    q = F.percentile_approx("latency_ms", [0.5, 0.95, 0.99], accuracy)
    out = _latencies(spark, root).groupBy("queue").agg(F.count(F.lit(1)).alias("messages"), q.alias("q"))
    return out.select(
        "queue", "messages",
        F.col("q")[0].alias("p50_ms"), F.col("q")[1].alias("p95_ms"), F.col("q")[2].alias("p99_ms"),
    )


def channel_summary(spark: SparkSession, root: str) -> DataFrame:
    """One row per consumer channel: queue, deliveries, time range, largest tag, redeliveries."""
    d = DD.distinct_deliveries(S.deliveries(spark, root), ["queue", "received_at", "redelivered"])
    return d.groupBy("channel_id").agg(
        F.min("queue").alias("queue"),
        F.count(F.lit(1)).alias("deliveries"),
        F.min("received_at").alias("first_received"),
        F.max("received_at").alias("last_received"),
        F.max("delivery_tag").alias("max_tag"),
        F.count_if("redelivered").alias("redelivered"),
    )


CHANNEL_SUMMARY_SQL = """
WITH d AS (SELECT DISTINCT channel_id, delivery_tag, queue, received_at, redelivered FROM deliveries)
SELECT channel_id, min(queue) AS queue, count(*) AS deliveries, min(received_at) AS first_received,
       max(received_at) AS last_received, max(delivery_tag) AS max_tag,
       count(*) FILTER (WHERE redelivered) AS redelivered
FROM d GROUP BY channel_id
"""


def queue_hourly_volume(spark: SparkSession, root: str) -> DataFrame:
    """Deliveries and body bytes per queue and hour of receipt."""
    d = DD.distinct_deliveries(
        S.deliveries(spark, root).withColumn("n_bytes", F.coalesce(F.length("body"), F.lit(0))),
        ["queue", "received_at", "n_bytes"],
    )
    return d.groupBy("queue", F.date_trunc("hour", "received_at").alias("hour")).agg(
        F.count(F.lit(1)).alias("deliveries"), F.sum("n_bytes").cast("bigint").alias("bytes")
    )


QUEUE_HOURLY_VOLUME_SQL = """
WITH d AS (SELECT DISTINCT channel_id, delivery_tag, queue, received_at, coalesce(octet_length(body), 0) AS n FROM deliveries)
SELECT queue, date_trunc('hour', received_at) AS hour, count(*) AS deliveries, CAST(sum(n) AS BIGINT) AS bytes
FROM d GROUP BY 1, 2
"""


def body_size_stats(spark: SparkSession, root: str) -> DataFrame:
    """Per queue: null and empty bodies, and the smallest, largest and mean body size."""
    d = DD.distinct_deliveries(
        S.deliveries(spark, root).withColumn("n_bytes", F.length("body")), ["queue", "n_bytes"]
    )
    return d.groupBy("queue").agg(
        F.count(F.lit(1)).alias("deliveries"),
        F.count_if(F.col("n_bytes").isNull()).alias("null_bodies"),
        F.count_if(F.col("n_bytes") == 0).alias("empty_bodies"),
        F.min("n_bytes").cast("int").alias("min_bytes"),
        F.max("n_bytes").cast("int").alias("max_bytes"),
        F.avg("n_bytes").alias("avg_bytes"),
    )


BODY_SIZE_STATS_SQL = """
WITH d AS (SELECT DISTINCT channel_id, delivery_tag, queue, octet_length(body) AS n FROM deliveries)
SELECT queue, count(*) AS deliveries, count(*) FILTER (WHERE n IS NULL) AS null_bodies,
       count(*) FILTER (WHERE n = 0) AS empty_bodies, CAST(min(n) AS INTEGER) AS min_bytes,
       CAST(max(n) AS INTEGER) AS max_bytes, avg(n) AS avg_bytes
FROM d GROUP BY queue
"""


def oversized_messages(spark: SparkSession, root: str, limit_bytes: int = OVERSIZED_BYTES) -> DataFrame:
    """Deliveries whose body is longer than ``limit_bytes`` (16 KiB)."""
    d = S.deliveries(spark, root).withColumn("bytes", F.length("body").cast("int"))
    d = d.where(F.col("bytes") > limit_bytes)
    return DD.distinct_deliveries(d, ["queue", "received_at", "bytes"]).select(
        "queue", "channel_id", "delivery_tag", "received_at", "bytes"
    )


OVERSIZED_MESSAGES_SQL = """
SELECT DISTINCT queue, channel_id, delivery_tag, received_at, CAST(octet_length(body) AS INTEGER) AS bytes
FROM deliveries WHERE octet_length(body) > 16384
"""


def queue_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Configured queues against queues with traffic: idle settings, unconfigured traffic."""
    settings = S.table(spark, root, "queue_settings").select("queue", "payload_format")
    traffic = S.deliveries(spark, root).groupBy("queue").agg(F.count(F.lit(1)).alias("deliveries"))
    both = settings.withColumn("_configured", F.lit(True)).join(traffic, "queue", "full")
    return both.select(
        "queue",
        F.coalesce("_configured", F.lit(False)).alias("configured"),
        "payload_format",
        F.coalesce("deliveries", F.lit(0)).cast("bigint").alias("deliveries"),
    )


QUEUE_COVERAGE_SQL = """
WITH t AS (SELECT queue, count(*) AS deliveries FROM deliveries GROUP BY queue)
SELECT coalesce(s.queue, t.queue) AS queue, s.queue IS NOT NULL AS configured, s.payload_format,
       CAST(coalesce(t.deliveries, 0) AS BIGINT) AS deliveries
FROM queue_settings s FULL OUTER JOIN t ON s.queue = t.queue
"""


def version_mix_daily(spark: SparkSession, root: str) -> DataFrame:
    """Daily telemetry deliveries by schema version tag (the body's first byte)."""
    d = S.deliveries(spark, root, "telemetry.readings").withColumn("tag", D.first_byte("body"))
    d = DD.distinct_deliveries(d, ["received_at", "tag"])
    return d.groupBy(F.to_date("received_at").alias("day"), "tag").agg(F.count(F.lit(1)).alias("deliveries"))


VERSION_MIX_DAILY_SQL = """
WITH d AS (SELECT DISTINCT channel_id, delivery_tag, received_at,
                  CASE WHEN octet_length(body) > 0 THEN CAST(('0x' || substr(hex(body), 1, 2)) AS INTEGER) END AS tag
           FROM deliveries WHERE queue = 'telemetry.readings')
SELECT CAST(received_at AS DATE) AS day, tag, count(*) AS deliveries FROM d GROUP BY 1, 2
"""


def content_type_drift(spark: SparkSession, root: str) -> DataFrame:
    """Per queue and day: deliveries whose content type is missing or not the queue's usual one.

    The usual type is the queue's most frequent non-null ``props.content_type`` (ties to
    the smaller name). Counts are aggregated per (queue, day, type) before the usual
    type is joined, so the join only sees small tables.
    """
    d = DD.distinct_deliveries(
        S.deliveries(spark, root).withColumn("content_type", F.col("props.content_type")),
        ["queue", "received_at", "content_type"],
    )
    per_type = d.groupBy("queue", F.to_date("received_at").alias("day"), "content_type").agg(
        F.count(F.lit(1)).alias("n")
    )
    totals = per_type.where(F.col("content_type").isNotNull()).groupBy("queue", "content_type").agg(F.sum("n").alias("n"))
    w = Window.partitionBy("queue").orderBy(F.desc("n"), "content_type")
    usual = totals.withColumn("_r", F.row_number().over(w)).where(F.col("_r") == 1).select(
        "queue", F.col("content_type").alias("usual_content_type")
    )
    joined = per_type.join(usual, "queue", "left")
    ct, u = F.col("content_type"), F.col("usual_content_type")
    return joined.groupBy("queue", "day", "usual_content_type").agg(
        F.sum("n").alias("deliveries"),
        F.coalesce(F.sum(F.when(ct.isNull(), F.col("n"))), F.lit(0)).cast("bigint").alias("missing"),
        F.coalesce(F.sum(F.when(ct.isNotNull() & (ct != u), F.col("n"))), F.lit(0)).cast("bigint").alias("wrong"),
    )


CONTENT_TYPE_DRIFT_SQL = """
WITH d AS (SELECT DISTINCT channel_id, delivery_tag, queue, received_at, props.content_type AS ct FROM deliveries),
c AS (SELECT queue, ct, count(*) AS n FROM d WHERE ct IS NOT NULL GROUP BY 1, 2),
u AS (SELECT queue, ct AS usual FROM (
        SELECT *, row_number() OVER (PARTITION BY queue ORDER BY n DESC, ct) AS r FROM c) WHERE r = 1)
SELECT d.queue, CAST(d.received_at AS DATE) AS day, u.usual AS usual_content_type, count(*) AS deliveries,
       count(*) FILTER (WHERE d.ct IS NULL) AS missing,
       count(*) FILTER (WHERE d.ct IS NOT NULL AND d.ct <> u.usual) AS wrong
FROM d LEFT JOIN u ON d.queue = u.queue GROUP BY 1, 2, 3
"""


def publish_confirm_gaps(spark: SparkSession, root: str) -> DataFrame:
    """Per queue and broker confirm state: published messages, and how many landed or not."""
    landed = _landed(spark, root).select("queue", "message_id", F.lit(True).alias("_landed"))
    p = _published(spark, root).join(landed, ["queue", "message_id"], "left")
    return p.groupBy("queue", "confirmed").agg(
        F.count(F.lit(1)).alias("messages"),
        F.count_if(F.col("_landed").isNotNull()).alias("landed"),
        F.count_if(F.col("_landed").isNull()).alias("not_landed"),
    )


PUBLISH_CONFIRM_GAPS_SQL = """
WITH p AS (SELECT queue, message_id, bool_or(confirmed) AS confirmed FROM publish_log GROUP BY 1, 2),
l AS (SELECT DISTINCT queue, props.message_id AS message_id FROM deliveries WHERE props.message_id IS NOT NULL)
SELECT p.queue, p.confirmed, count(*) AS messages, count(l.message_id) AS landed,
       count(*) - count(l.message_id) AS not_landed
FROM p LEFT JOIN l ON p.queue = l.queue AND p.message_id = l.message_id GROUP BY 1, 2
"""


def sent_to_received_lag(spark: SparkSession, root: str, accuracy: int = 10_000) -> DataFrame:
    """Per queue, approximate percentiles of landing time minus the producer's send time.

    ``props.sent_at`` has whole seconds, so lags are in seconds; deliveries without a send
    time are left out and counted. Separates producer-side delay (before sending) from
    what publish-to-landing latency measures.
    """
    d = DD.distinct_deliveries(
        S.deliveries(spark, root).withColumn("sent_at", F.col("props.sent_at")), ["queue", "received_at", "sent_at"]
    )
    lag = (F.unix_micros("received_at") - F.unix_micros("sent_at")) / F.lit(1e6)
    q = F.percentile_approx(lag, [0.5, 0.95, 0.99], accuracy)
    out = d.groupBy("queue").agg(
        F.count("sent_at").alias("deliveries"),
        F.count_if(F.col("sent_at").isNull()).alias("without_sent_at"),
        q.alias("q"),
        F.max(lag).alias("max_s"),
    )
    return out.select(
        "queue", "deliveries", "without_sent_at",
        F.col("q")[0].alias("p50_s"), F.col("q")[1].alias("p95_s"), F.col("q")[2].alias("p99_s"), "max_s",
    )
