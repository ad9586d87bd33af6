"""Envelope jobs against the expected SQL beside them, on the test tables and the odd copy."""

import pytest

from table_checks import assert_same_rows, data_dir, duck
from queuetables.plans import accounts as PA
from queuetables.plans import commerce as PC
from queuetables.plans import decoding as P
from queuetables.plans import deliveries as PD

CASES = [
    (PD.dedupe_redeliveries, PD.DEDUPE_REDELIVERIES_SQL),
    (PD.delivery_duplication_report, PD.DELIVERY_DUPLICATION_REPORT_SQL),
    (PD.redelivery_rate_daily, PD.REDELIVERY_RATE_DAILY_SQL),
    (PD.redelivery_lag, PD.REDELIVERY_LAG_SQL),
    (PD.message_gap_detection, PD.MESSAGE_GAP_DETECTION_SQL),
    (PD.publish_reconciliation, PD.PUBLISH_RECONCILIATION_SQL),
    (PD.queue_backlog_hourly, PD.QUEUE_BACKLOG_HOURLY_SQL),
    (PD.end_to_end_latency, PD.END_TO_END_LATENCY_SQL),
    (PD.channel_summary, PD.CHANNEL_SUMMARY_SQL),
    (PD.queue_hourly_volume, PD.QUEUE_HOURLY_VOLUME_SQL),
    (PD.body_size_stats, PD.BODY_SIZE_STATS_SQL),
    (PD.oversized_messages, PD.OVERSIZED_MESSAGES_SQL),
    (PD.queue_coverage, PD.QUEUE_COVERAGE_SQL),
    (PD.version_mix_daily, PD.VERSION_MIX_DAILY_SQL),
    (PD.content_type_drift, PD.CONTENT_TYPE_DRIFT_SQL),
    (PD.publish_confirm_gaps, PD.PUBLISH_CONFIRM_GAPS_SQL),
    (PA.account_activity_daily, PA.ACCOUNT_ACTIVITY_DAILY_SQL),
    (PA.top_accounts_by_volume, PA.TOP_ACCOUNTS_BY_VOLUME_SQL),
    (PA.orphan_account_refs, PA.ORPHAN_ACCOUNT_REFS_SQL),
    (PA.accounts_without_activity, PA.ACCOUNTS_WITHOUT_ACTIVITY_SQL),
    (PC.correlation_chains, PC.CORRELATION_CHAINS_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql(spark, folder, job, sql):
    root = data_dir(folder)
    ref = duck(root).execute(sql).fetchdf()
    assert_same_rows(job(spark, root), ref)


def test_approx_latency_ranks_within_tolerance(spark):
    root = data_dir("sf0.01")
    exact = duck(root).execute(
        """
        WITH p AS (SELECT queue, message_id, min(published_at) AS pub FROM publish_log GROUP BY 1, 2),
        l AS (SELECT queue, props.message_id AS message_id, min(received_at) AS rec FROM deliveries
              WHERE props.message_id IS NOT NULL GROUP BY 1, 2)
        SELECT queue, (epoch_us(rec) - epoch_us(pub)) / 1000.0 AS ms FROM p JOIN l USING (queue, message_id)
        """
    ).fetchdf()
    approx = {r["queue"]: r for r in PD.approx_latency_percentiles(spark, root).collect()}
    for queue, grp in exact.groupby("queue"):
        vals = sorted(grp["ms"])
        n = len(vals)
        assert approx[queue]["messages"] == n
        for p, col in ((0.5, "p50_ms"), (0.95, "p95_ms"), (0.99, "p99_ms")):
            target = -(-int(p * 100) * n // 100)
            lo, hi = vals[max(0, target - 1 - int(0.01 * n))], vals[min(n - 1, target - 1 + int(0.01 * n))]
            assert lo <= approx[queue][col] <= hi


def test_approx_distinct_accounts_within_five_percent(spark):
    root = data_dir("sf0.01")
    exact = dict(
        duck(root).execute(
            f"SELECT queue, count(DISTINCT account_id) FROM ({PA.ACCOUNT_TRAFFIC_SQL}) GROUP BY queue"
        ).fetchall()
    )
    for r in PA.approx_distinct_accounts_per_queue(spark, root).collect():
        assert abs(r["accounts_est"] - exact[r["queue"]]) <= 0.05 * exact[r["queue"]]


def test_heavy_hitters_include_the_hot_account(spark):
    root = data_dir("sf0.01")
    counts = dict(duck(root).execute(f"SELECT account_id, count(*) FROM ({PA.ACCOUNT_TRAFFIC_SQL}) GROUP BY 1").fetchall())
    total = sum(counts.values())
    got = {r["account_id"]: r["est_deliveries"] for r in PA.approx_top_accounts(spark, root).collect()}
    must = {a for a, c in counts.items() if c >= 0.01 * total}
    assert must <= set(got)
    assert all(counts[a] >= 0.009 * total and abs(got[a] - counts[a]) <= 0.001 * total for a in got)
    assert 1000000007 in got


def test_order_event_retries_match_brute_force(spark):
    root = data_dir("sf0.01")
    events = PC.order_events(spark, root).collect()
    ids = {}
    for e in events:
        if e["message_id"] is not None:
            ids.setdefault((e["order_id"], e["status"], e["ts"]), set()).add(e["message_id"])
    want = {}
    for (_, _, ts), mids in ids.items():
        day = ts.date()
        w = want.setdefault(day, [0, 0, 0])
        w[0] += 1
        w[1] += len(mids) > 1
        w[2] += len(mids) - 1
    got = {r["day"]: [r["events"], r["retried"], r["extra_messages"]] for r in PC.order_event_retries(spark, root).collect()}
    assert got == want


def test_sent_to_received_lag_ranks_within_tolerance(spark):
    root = data_dir("sf0.01")
    lags = duck(root).execute(
        """SELECT queue, (epoch_us(received_at) - epoch_us(props.sent_at)) / 1e6 AS s
           FROM (SELECT DISTINCT channel_id, delivery_tag, queue, received_at, props FROM deliveries)
           WHERE props.sent_at IS NOT NULL"""
    ).fetchdf()
    got = {r["queue"]: r for r in PD.sent_to_received_lag(spark, root).collect()}
    for queue, grp in lags.groupby("queue"):
        vals = sorted(grp["s"])
        n = len(vals)
        assert got[queue]["deliveries"] == n
        k = -(-50 * n // 100)
        assert vals[max(0, k - 1 - n // 100)] <= got[queue]["p50_s"] <= vals[min(n - 1, k - 1 + n // 100)]
        assert abs(got[queue]["max_s"] - vals[-1]) < 1e-6


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_single_scan_quarantine_equals_per_queue_decoders(spark, folder):
    root = data_dir(folder)
    fast = P.quarantine_undecodable(spark, root).select("queue", "channel_id", "delivery_tag", "error_code").collect()
    slow = []
    for queue in P.settings_by_queue(spark, root):
        dec = P.decode_queue(spark, root, queue).where("error_code IS NOT NULL")
        slow += dec.select("queue", "channel_id", "delivery_tag", "error_code").collect()
    assert sorted(map(tuple, fast)) == sorted(map(tuple, slow))
