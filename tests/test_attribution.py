"""As-of joins and order attribution, against plain Python."""

import datetime as dt
import os
import random

import pytest
from pyspark.sql import functions as F

from queuetables.operators.asof import as_of_join
from queuetables.plans.attribution import order_attribution
from queuetables.plans.common import decoded_records
from queuetables.sources import tables as S
from table_checks import data_dir

START = dt.datetime(2026, 3, 1)
least_null = lambda values: tuple((v is not None, v or "") for v in values)


def latest(views, account, time):
    """The last of ``(account, time, *values)`` at or before ``time``; ties by the greatest values."""
    fitting = [v for v in views if v[0] is not None and v[0] == account and v[1] is not None and time is not None and v[1] <= time]
    return max(fitting, key=lambda v: (v[1], least_null(v[2:])), default=(None,) * 5)[1:]


def test_as_of_join_equals_plain_search(spark):
    rng = random.Random(3)
    moment = lambda: rng.choice([None, *(START + dt.timedelta(hours=rng.randrange(96)) for _ in range(9))])
    some = lambda *values: rng.choice(values)
    views = [(some(1, 1, 1, 2, None), moment(), some("s", "t", None), some("a", "é", "z", None), some("r", None)) for _ in range(80)]
    orders = [(k, some(1, 1, 2, 3, None), moment()) for k in range(120)]
    right = spark.createDataFrame(views * 2, "account_id long, seen timestamp, s string, page string, referrer string")
    left = spark.createDataFrame(orders, "id long, account_id long, at timestamp")
    got = as_of_join(left, right, ["account_id"], "at", "seen", ["s", "page", "referrer"]).orderBy("id").collect()
    want = [(k, a, t, *(lambda v: (*v[1:], v[0]))(latest(views, a, t))) for k, a, t in orders]
    assert [tuple(r) for r in got] == want


@pytest.mark.parametrize("first", ["orders.events", "web.sessions"])
def test_orders_find_their_page_in_either_order_of_arrival(spark, scratch, first):
    root, landing, out = data_dir("sf0.001"), os.path.join(scratch, "landing"), os.path.join(scratch, "out")
    for name in ("queue_settings", "avro_schemas"):
        S.table(spark, root, name).write.parquet(os.path.join(landing, f"{name}.parquet"))
    rows = S.deliveries(spark, root).where(F.col("queue").isin("orders.events", "web.sessions"))
    odd_tag = F.col("delivery_tag") % 2 == 1  # half of the other queue's messages come late
    for part in (rows.where((F.col("queue") == first) | odd_tag), rows.where((F.col("queue") != first) & ~odd_tag)):
        part.coalesce(1).write.mode("append").parquet(os.path.join(landing, "deliveries.parquet"))
        got = order_attribution(spark, landing, out).collect()
    views = [(v.account_id, v.ts, v.session_id, v.page, v.referrer) for v in decoded_records(spark, root, "web.sessions").collect()]
    created = {}
    for o in decoded_records(spark, root, "orders.events").where("status = 'CREATED'").collect():
        if o.order_id not in created or o.ts < created[o.order_id].ts:
            created[o.order_id] = o
    want = set()
    for o in created.values():
        time, *view = latest(views, o.account_id, o.ts)
        want.add((o.order_id, o.account_id, o.ts, o.amount_cents, o.currency.strip(" ").upper(), *view, time))
    assert len(got) == len(want) and {tuple(r) for r in got} == want
    assert any(r.page for r in got)
