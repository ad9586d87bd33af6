"""Erasing closed accounts, against plain Python."""

import os
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from queuetables.plans.decoding import decode_queue, settings_by_queue
from queuetables.plans.erasure import audited_account, erase_closed_accounts, require_erased, routed_account
from queuetables.sources import tables as S
from table_checks import data_dir


def plain(value):
    """Rows as values that can be counted."""
    return tuple(plain(v) for v in value) if isinstance(value, (tuple, list)) else bytes(value) if isinstance(value, bytearray) else value


def held_accounts(spark, root):
    """The account in the body of each delivery that has one, by (channel, tag)."""
    found = {}
    for queue, setting in settings_by_queue(spark, root).items():
        if setting["payload_format"] in ("raw", "text"):
            continue
        rows = decode_queue(spark, root, queue).where("error_code is null")
        found |= {(r[0], r[1]): r[2] for r in rows.select("channel_id", "delivery_tag", "value.account_id").collect()}
    return found


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_erasure_equals_plain_search(spark, scratch, folder):
    root, out = data_dir(folder), os.path.join(scratch, "out")
    held = held_accounts(spark, root)
    accounts = S.table(spark, root, "accounts").collect()
    closed = {a.account_id for a in accounts if a.status == "closed" and a.account_id is not None}
    routed = lambda r: {int(m[1]) for m in [re.match(r"acct\.(0|[1-9][0-9]*)\.", r.routing_key or "")] if m}

    landed, logged, by_message, stay = Counter(), Counter(), {}, []
    for d in S.deliveries(spark, root).collect():
        named = routed(d) | {held.get((d.channel_id, d.delivery_tag))}
        if d.queue == "audit.raw" and (m := re.search(rb"account[^0-9]*([0-9]+)", d.body or b"")):
            named.add(int(m[1]))
        named &= closed
        landed.update(named)
        if d.queue is not None and d.props and d.props.message_id is not None:
            by_message.setdefault((d.queue, d.props.message_id), set()).update(named)
        stay += [] if named else [plain(d)]
    log_stays = []
    for r in S.table(spark, root, "publish_log").collect():
        named = (routed(r) & closed) | by_message.get((r.queue, r.message_id), set())
        logged.update(named)
        log_stays += [] if named else [plain(r)]

    got = {r[0]: r[1:] for r in erase_closed_accounts(spark, root, out).collect()}
    assert got == {a: (landed[a], logged[a]) for a in closed}
    assert Counter(map(plain, S.deliveries(spark, out).collect())) == Counter(stay)
    assert Counter(map(plain, S.table(spark, out, "publish_log").collect())) == Counter(log_stays)
    assert folder == "odd" or (sum(landed.values()) and sum(logged.values()))

    # nothing is left for a second run, and a table that still names a closed account is refused
    for name in ("accounts", "queue_settings", "avro_schemas"):
        S.table(spark, root, name).write.parquet(os.path.join(out, f"{name}.parquet"))
    assert not erase_closed_accounts(spark, out).where("deliveries_erased + log_rows_erased > 0").count()
    if sum(landed.values()):
        with pytest.raises(RuntimeError):
            require_erased(spark, root, root, S.table(spark, root, "accounts").where("status = 'closed'").select("account_id"))


def test_accounts_in_routing_keys_and_audit_messages(spark):
    # made up for the test: broken JSON, bytes that are no text, numbers beyond 64 bits
    rows = [
        ("acct.7.x", b'{"account_id": 12, "n": 5}', 7, 12), ("acct.07.x", b'{"n": 5, "account": "a\n\xff 3', None, 3),
        ("acct.7", b"account", None, None), (None, None, None, None), ("acct.8.\n", b"5 Account 6", 8, None),
        ("xacct.8.", b"account 99999999999999999999 5", None, None),
    ]
    df = spark.createDataFrame([r[:2] for r in rows], "routing_key string, body binary")
    got = df.select(routed_account().alias("routed"), audited_account().alias("audited")).collect()
    assert [tuple(r) for r in got] == [r[2:] for r in rows]
