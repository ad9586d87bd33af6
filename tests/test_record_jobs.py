"""Jobs over decoded records, on a few rows made up here, with results worked out by hand."""

import datetime as dt

import pytest

from queuetables.plans import meters, telemetry, web


def at(day: int, hour: int = 0, minute: int = 0, second: int = 0) -> dt.datetime:
    return dt.datetime(2026, 3, day, hour, minute, second)


@pytest.fixture
def records(spark, monkeypatch):
    """Lets the jobs of a module read given rows instead of decoded messages."""

    def use(module, rows, schema):
        df = spark.createDataFrame(rows, schema)
        monkeypatch.setattr(module, "decoded_records", lambda *args, **options: df)

    return use


def rows(df, *columns):
    return sorted(tuple(r) for r in df.select(*columns).collect())


def test_pages(spark, records):
    views = [
        (at(1), "/a", "s1", True), (at(1), "/a", "s1", False), (at(1), "/b", "s1", False), (at(1), "/b", "s2", False),
        (at(1), "/c", "s3", True), (at(1), "/d", "s3", None), (at(2), "/a", "s4", False),
    ]
    records(web, views, "ts timestamp, page string, session_id string, bounced boolean")
    got = rows(web.bounce_rate_by_page(spark, ""), "page", "views", "bounced", "bounce_rate")
    assert got == [("/a", 3, 1, 1 / 3), ("/b", 2, 0, 0.0), ("/c", 1, 1, 1.0), ("/d", 1, 0, 0.0)]
    got = rows(web.top_pages_daily(spark, ""), "day", "rank", "page", "sessions")
    first, second = at(1).date(), at(2).date()
    assert got == [(first, 1, "/b", 2), (first, 2, "/a", 1), (first, 3, "/c", 1), (second, 1, "/a", 1)]


READING = (
    "channel_id string, delivery_tag long, received_at timestamp, device_id long, account_id long, "
    "metric string, ts timestamp, value double, quality string, version_tag int"
)


def reading(tag, device, ts, value, account=1, delay=0, metric="co2", quality="GOOD", version=3):
    return ("c", tag, ts + dt.timedelta(seconds=delay), device, account, metric, ts, value, quality, version)


def test_devices(spark, records):
    given = [
        reading(1, 1, at(1, 10), 1.0, delay=600), reading(2, 1, at(1, 10, 30), 3.0, delay=601),
        reading(3, 1, at(3, 10), float("nan"), account=9), reading(4, 1, at(3, 10), 5.0, account=7, quality="BAD"),
        reading(5, 2, at(2, 10), 8.0, version=1), reading(6, 3, at(2, 9), 8.0, metric="rssi"),
    ]
    records(telemetry, given, READING)
    got = rows(telemetry.late_readings(spark, ""), "day", "readings", "late", "late_share")
    assert got == [(at(1).date(), 2, 1, 0.5), (at(2).date(), 2, 0, 0.0), (at(3).date(), 2, 0, 0.0)]
    got = rows(telemetry.device_last_seen(spark, ""), "device_id", "account_id", "last_ts", "readings")
    assert got == [(1, 7, at(3, 10), 4), (2, 1, at(2, 10), 1), (3, 1, at(2, 9), 1)]
    # exactly 24 hours of silence is not yet stale
    assert rows(telemetry.stale_devices(spark, ""), "device_id", "hours_silent") == [(3, 25.0)]
    got = rows(telemetry.readings_quality_mix(spark, ""), "version_tag", "quality", "readings")
    assert got == [(1, "GOOD", 1), (3, "BAD", 1), (3, "GOOD", 4)]
    got = rows(telemetry.readings_hourly_by_account(spark, "").where("account_id = 1"), "metric", "hour", "readings", "avg_value")
    assert got == [("co2", at(1, 10), 2, 2.0), ("co2", at(2, 10), 1, 8.0), ("rssi", at(2, 9), 1, 8.0)]
    got = rows(telemetry.device_hourly_pivot(spark, ""), "device_id", "hour", "co2", "rssi")
    assert got == [(1, at(1, 10), 2.0, None), (1, at(3, 10), 5.0, None), (2, at(2, 10), 8.0, None), (3, at(2, 9), None, 8.0)]
    assert rows(telemetry.approx_distinct_devices_per_day(spark, ""), "devices_est") == [(1.0,), (1.0,), (2.0,)]


def test_anomalies_and_moving_average(spark, records):
    given = [reading(k, 1, at(1, 23, 30 + k), 0.0) for k in range(29)] + [reading(29, 1, at(2), 30.0)]
    given += [reading(40 + k, 2, at(1, 1, k), 100.0 * (k == 8)) for k in range(9)]  # too few readings to judge
    records(telemetry, given, READING)
    (found,) = telemetry.reading_anomalies(spark, "").collect()
    # mean 1, variance 30 * 30 / 30 - 1 = 29
    assert found["delivery_tag"] == 29 and found["zscore"] == pytest.approx(29**0.5)
    got = {r["delivery_tag"]: r["moving_avg"] for r in telemetry.readings_moving_average(spark, "").collect()}
    assert got[28] == 0.0 and got[29] == 6.0 and got[48] == 20.0  # over midnight as well


def test_meters(spark, records):
    given = [(1, 5, at(1, 10), 100), (1, 5, at(1, 10), 100), (1, 5, at(1, 11), 130), (1, 5, at(2, 11), 20), (2, 5, at(1, 11), 7), (2, 5, at(1, 11, 30), 9)]
    records(meters, given, "meter_id long, account_id long, read_at timestamp, register_wh long")
    got = {(r["meter_id"], r["read_at"]): r["delta_wh"] for r in meters.meter_deltas(spark, "").collect()}
    assert got == {(1, at(1, 10)): None, (1, at(1, 11)): 30, (1, at(2, 11)): 20, (2, at(1, 11)): None, (2, at(1, 11, 30)): 2}
    got = rows(meters.meter_hourly_consumption(spark, ""), "account_id", "hour", "wh", "meters")
    assert got == [(5, at(1, 11), 32, 2), (5, at(2, 11), 20, 1)]
