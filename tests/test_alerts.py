"""Alerts for paid orders that don't move on, against plain Python."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from queuetables.plans.alerts import alert_log, unshipped_order_alerts
from queuetables.plans.common import decoded_records
from queuetables.sources import tables as S
from table_checks import data_dir

DAY = dt.timedelta(hours=24)


def expected(events):
    """Overdue orders among ``(order, account, status, time)``."""
    out, now = set(), max(e[3] for e in events)
    for order in {e[0] for e in events}:
        paid = min(((t, a) for o, a, s, t in events if o == order and s == "PAID"), default=None)
        moved = min((t for o, _, s, t in events if o == order and s not in ("PAID", "CREATED")), default=None)
        if paid and now - paid[0] > DAY and (moved is None or moved - paid[0] > DAY):
            out.add((order, paid[1], paid[0], moved))
    return out


@pytest.mark.parametrize("late", ["old events", "events that move orders on"])
def test_alerts_follow_the_stream(spark, scratch, late):
    root, landing, out = data_dir("sf0.001"), os.path.join(scratch, "landing"), os.path.join(scratch, "out")
    for name in ("queue_settings", "avro_schemas"):
        S.table(spark, root, name).write.parquet(os.path.join(landing, f"{name}.parquet"))
    rows = S.deliveries(spark, root, "orders.events").where("channel_id is not null")
    records = decoded_records(spark, root, "orders.events").collect()
    middle = sorted(r.ts for r in records)[len(records) // 2]
    comes_late = (lambda r: r.ts < middle) if late == "old events" else (lambda r: r.status not in ("CREATED", "PAID"))
    tags = spark.createDataFrame(sorted({(r.channel_id, r.delivery_tag) for r in records if comes_late(r)}), "channel_id string, delivery_tag long")
    open_alerts, seen, changes = {}, [], set()
    for k, how in enumerate(("left_anti", "left_semi")):
        part = rows.join(tags, ["channel_id", "delivery_tag"], how).select(rows.columns)
        part.coalesce(1).write.mode("append").parquet(os.path.join(landing, "deliveries.parquet"))
        got = unshipped_order_alerts(spark, landing, out).collect()
        seen += [(r.order_id, r.account_id, r.status, r.ts) for r in records if comes_late(r) == (k == 1)]
        assert len(got) == len(set(got)) and {tuple(r) for r in got} == expected(seen)
        # the log, followed from its start, leads to the same alerts
        for r in alert_log(spark, out).where(F.col("epoch") == k).collect():
            changes.add(r.change)
            assert (r.order_id in open_alerts) == (r.change != "raised")
            open_alerts[r.order_id] = tuple(r)[:4]
            if r.change == "withdrawn":
                del open_alerts[r.order_id]
        assert set(open_alerts.values()) == expected(seen)
    assert got and ("raised" if late == "old events" else "withdrawn") in changes
