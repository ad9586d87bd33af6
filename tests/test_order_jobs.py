"""Order and billing jobs over a few decoded records made up here, with results worked out by hand."""

import datetime as dt
from decimal import Decimal

from queuetables.plans import commerce

DAY = dt.date(2026, 3, 1)


def at(hour: int, day: int = 1) -> dt.datetime:
    return dt.datetime(2026, 3, day, hour)


def rows(df, *columns):
    return sorted((tuple(r) for r in df.select(*columns).collect()), key=str)


def test_paid_orders(spark, monkeypatch, scratch):
    first = (1, "PAID", at(9), 7, 500, " eur", [("x", 2, 100), ("x", 1, 100), ("y", 1, 200)])
    given = [
        first, first,  # landed twice
        (1, "PAID", at(9, day=2), 7, 500, "EUR", [("x", 9, 100)]),  # a later payment doesn't count
        (2, "CREATED", at(9), 7, 900, "EUR", [("z", 9, 100)]),
        (3, "PAID", at(23), 8, 300, "USD", [("y", 3, 100)]),
    ]
    lines = "array<struct<sku: string, qty: int, unit_cents: long>>"
    df = spark.createDataFrame(
        given, f"order_id long, status string, ts timestamp, account_id long, amount_cents long, currency string, lines {lines}"
    )
    monkeypatch.setattr(commerce, "decoded_records", lambda *args, **options: df)
    got = rows(commerce.daily_order_revenue(spark, ""), "day", "currency", "orders", "paid_cents")
    assert got == [(DAY, "EUR", 1, 500), (DAY, "USD", 1, 300)]
    got = rows(commerce.sku_units_paid(spark, ""), "sku", "orders", "units", "revenue_cents")
    assert got == [("x", 1, 3, 300), ("y", 2, 4, 500)]
    got = rows(commerce.top_skus_daily(spark, ""), "day", "rank", "sku", "units")
    assert got == [(DAY, 1, "y", 4), (DAY, 2, "x", 3)]
    accounts = spark.createDataFrame([(7, " Pro", "eu")], "account_id long, plan string, region string")
    accounts.write.parquet(f"{scratch}/accounts.parquet")
    got = rows(commerce.revenue_by_plan_region(spark, scratch), "level", "currency", "plan", "region", "orders", "paid_cents")
    assert got == sorted(
        [(level, "EUR", "pro" if level < 2 else None, "eu" if level < 1 else None, 1, 500) for level in range(3)]
        + [(level, "USD", None, None, 1, 300) for level in range(3)],
        key=str,
    )


def test_invoices(spark, monkeypatch):
    due, later = dt.date(2026, 3, 20), dt.date(2026, 3, 30)
    given = [
        (1, 7, " issued", at(1), Decimal("10.10"), due), (2, 7, "ISSUED", at(2), Decimal("5.05"), due),
        (2, 7, "Paid", at(3), Decimal("5.05"), due), (3, 8, "ISSUED", at(4), Decimal("1.00"), later),
    ]
    df = spark.createDataFrame(
        given, "invoice_id long, account_id long, kind string, ts timestamp, amount decimal(12,2), due_date date"
    )
    monkeypatch.setattr(commerce, "decoded_records", lambda *args, **options: df)
    got = rows(commerce.billing_daily_totals(spark, ""), "day", "kind", "events", "invoices", "amount")
    assert got == [(DAY, "ISSUED", 3, 3, Decimal("16.15")), (DAY, "PAID", 1, 1, Decimal("5.05"))]
    got = rows(commerce.overdue_invoices(spark, ""), "invoice_id", "account_id", "amount", "due_date", "days_overdue")
    assert got == [(1, 7, Decimal("10.10"), due, 10)]
