"""Baskets, customer scores, forecasts and alerts on rows worked out by hand."""

from __future__ import annotations

import datetime as dt
import random
from decimal import Decimal

import pyarrow as pa

from orderlens import schemas
from orderlens.operators import corrections, customers, forecast


def test_customer_segments(spark):
    day = lambda d: dt.datetime(2026, 3, d, 12, tzinfo=dt.timezone.utc)
    sales = [
        ("1", "a", "x", "y", day(10), Decimal(5)), ("2", "a", "x", "y", day(2), Decimal(5)), ("3", "b", "x", "y", day(9), Decimal(10)),
        ("4", "b ", "x", "y", day(9), None), (None, "c", "x", "y", day(1), Decimal(-1)), ("9", None, "x", "y", day(11), Decimal(99)),
    ]
    got = customers.customer_segments(customers.customer_totals(spark.createDataFrame(sales, schemas.SALE))).collect()
    assert {r.customer_id: tuple(r)[1:] for r in got} == {
        "a": (1, 2, Decimal(10), 4, 4, 3), "b": (2, 1, Decimal(10), 2, 2, 3), "b ": (2, 1, Decimal(0), 2, 2, 2), "c": (10, 0, Decimal(-1), 1, 1, 1),
    }


def test_forecast_learns_from_earlier_days_only(spark):
    first, cutoff = dt.date(2026, 3, 2), dt.date(2026, 3, 16)
    weekly = [10, 0, 0, 0, 0, 0, 60]
    rows = [("A", first + dt.timedelta(days=i), weekly[i % 7]) for i in range(14)] + [("B", first, -5), ("C", first, None)]
    later = [("A", cutoff, 7), ("A", cutoff + dt.timedelta(days=1), None), ("D", cutoff, 1)]
    table = lambda r: spark.createDataFrame(r, "stock_code string, day date, quantity int")
    got = {(r.stock_code, r.forecast_date): r for r in forecast.demand_forecast(table(rows + later), first, cutoff).collect()}
    without = forecast.demand_forecast(table(rows), first, cutoff).collect()
    assert {k: r.units_forecast for k, r in got.items()} == {(r.stock_code, r.forecast_date): r.units_forecast for r in without}
    assert len(got) == 21 and got["A", cutoff].units_actual == 7 and all(r.units_forecast >= 0 for r in got.values())
    # Mondays: 20 of A in 2 days, and 20 days at A's mean of 10 times the Mondays' share of 7.5 to 135 / 14.
    assert round(got["A", cutoff].units_forecast, 4) == round((20 + 20 * 10 * 7.5 / (135 / 14)) / 22, 4)
    assert got["A", cutoff + dt.timedelta(days=6)].units_forecast > 50


def test_days_are_corrected_for_what_came_after_they_closed(spark):
    at = lambda day, hour: dt.datetime(2026, 3, day, hour, tzinfo=dt.timezone.utc)
    lines = [
        ("late", "A", 1, "c", "1-1", at(2, 9), at(3, 4)), ("intime", "A", 1, "c", "1-1", at(2, 9), at(3, 3)),
        ("moved", "A", 2, "c", "1-1", at(2, 9), at(2, 10)), ("moved", "A", 2, "c", "1-1", at(1, 9), at(5, 0)),
        ("place", "A", 1, "c", "2-1", at(2, 9), None), (None, "B", 1, "c", "1-1", at(2, 9), at(2, 10)),
    ]
    rows = spark.createDataFrame(lines, "invoice_no string, stock_code string, quantity int, customer_id string, location string, invoice_ts timestamp, landed_at timestamp")
    countries = spark.createDataFrame([(1, "Onia", at(1, 0)), (2, "Duonia", at(3, 5))], "country_id int, country_name string, landed_at timestamp")
    price = lambda p, day, value, landed: (p, p, "", Decimal(value), dt.date(2026, 3, day), landed)
    prices = spark.createDataFrame(
        [price("A", 1, 10, at(1, 0)), price("A", 2, 10, at(2, 0)), price("B", 2, 7, at(2, 0)), price("B", 2, 5, at(9, 0))],
        "stock_code string, product_name string, product_description string, unit_price decimal(10,5), price_date date, landed_at timestamp",
    )
    closed = corrections.closed_items(rows, countries, prices)
    assert sorted((r.invoice_no or "", r.price) for r in closed.collect()) == [("", 7), ("intime", 10), ("moved", 20)]
    final = [(2, "late", 10), (2, "intime", 10), (1, "moved", 20), (2, "place", 10), (2, None, 5)]
    final = spark.createDataFrame([(dt.date(2026, 3, d), i, Decimal(p)) for d, i, p in final], "sale_date date, invoice_no string, price decimal(21,5)")
    got = {(r.sale_date.day, r.invoice_no): r.correction for r in corrections.corrections(closed, final).collect()}
    assert got == {(2, "late"): 10, (2, "moved"): -20, (1, "moved"): 20, (2, "place"): 10, (2, None): -2}
