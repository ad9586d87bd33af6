"""Log and audit jobs over a few deliveries made up here, with results worked out by hand."""

import datetime as dt

import pytest

from queuetables.plans import logs

LINES = [
    b"2026-03-01T10:00:00.000Z ERROR [api] broker 17 lost",
    b"\xef\xbb\xbf  2026-03-01T10:59:59.999Z error [api] broker x9 lost",
    b"2026-03-01T11:00:00.000Z Warning [api] slow \xff",
    b"no header, but a BROKER",
    None,
]


def login(minute: int, action: str = "login_failed", account: str = "7") -> bytes:
    return f'{{"action": "{action}", "at": "2026-03-01T10:{minute:02d}:00Z", "account_id": {account}}}'.encode()


AUDIT = [login(m) for m in (10, 11, 12, 13)] + [login(19, " Login_Failed ")]  # a burst of five
AUDIT += [login(m, account="8") for m in (8, 9, 10, 11, 12)]  # five as well, but over two windows
AUDIT += [login(1, account='"7"'), login(1, "logout"), b'{"action": 3, "at": "2026-03-01T10:00:00Z"}', b"[1]", b"\xff", None]


@pytest.fixture
def landed(spark, scratch):
    """A folder whose deliveries hold the lines, and each audit event twice."""
    at = dt.datetime(2026, 3, 1, 12)
    rows = [("app.logs", "a", k, at, body, (None,)) for k, body in enumerate(LINES)]
    rows += [("audit.raw", channel, k, at, body, (f"m{k}",)) for channel in "bc" for k, body in enumerate(AUDIT)]
    schema = "queue string, channel_id string, delivery_tag long, received_at timestamp, body binary, props struct<message_id: string>"
    spark.createDataFrame(rows, schema).write.parquet(f"{scratch}/deliveries.parquet")
    return scratch


def rows(df, *columns):
    return sorted((tuple(r) for r in df.select(*columns).collect()), key=str)


def test_log_lines(spark, landed):
    ten, eleven = dt.datetime(2026, 3, 1, 10), dt.datetime(2026, 3, 1, 11)
    got = rows(logs.app_log_level_counts(spark, landed), "hour", "service", "level", "lines")
    assert got == sorted([(ten, "api", "ERROR", 2), (eleven, "api", "WARN", 1), (None, None, None, 1)], key=str)
    got = rows(logs.app_log_error_templates(spark, landed), "rank", "template", "lines", "first_seen")
    assert got == [(1, "broker # lost", 2, ten)]
    assert rows(logs.app_log_search(spark, landed), "delivery_tag") == [(0,), (1,), (3,)]


def test_audit_events(spark, landed):
    day = dt.date(2026, 3, 1)
    got = rows(logs.audit_action_counts(spark, landed), "day", "action", "events")
    assert got == [(day, "login_failed", 11), (day, "logout", 1)]
    got = rows(logs.failed_login_bursts(spark, landed), "account_id", "window_start", "failures")
    assert got == [(7, dt.datetime(2026, 3, 1, 10, 10), 5)]
