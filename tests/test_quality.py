"""Feed-quality reports on a few rows, with expected results worked out by hand."""

from __future__ import annotations

import datetime as dt
import random
from decimal import Decimal

import pytest

from helpers import rows_of
from orderlens.operators import quality, silver

RAW = "invoice_no string, stock_code string, quantity string, invoice_date string, customer_id string, country string, source_file string, landed_at timestamp"
RAW_PRICES = "stock_code string, product_name string, product_description string, price_date string, unit_price string, source_file string, landed_at timestamp"
LINES = "invoice_no string, stock_code string, quantity int, customer_id string, location string, invoice_ts timestamp"
PRICES = "stock_code string, price_date date, unit_price decimal(10,5)"


def at(day, hour, minute=0):
    return dt.datetime(2026, 3, day, hour, minute, tzinfo=dt.timezone.utc)


def day(n):
    return dt.date(2026, 3, n)


@pytest.fixture(scope="module")
def orders(spark):
    rows = [
        ("1", "A", "2", "02/03/2026 03:59", "ann", "7-1", "f1", at(2, 4)),
        ("1", "A", "3", "02/03/2026 03:59", "ann", "7-1", "f2", at(2, 4, 1)),
        ("2", "B", "x", "02/03/2026 04:00", "bob", "07-03-9", "f1", at(2, 4)),
        ("3", "B", "0", "02/03/2026 23:00", "bob", "7-2", "f2", at(3, 0, 1)),
        ("4", "C", "1", "31/02/2026 10:00", "bob", "7-2", "f2", at(3, 0, 1)),
        ("5", "C", "1", "03/03/2026 10:00", "cyd", "here", "f3", at(3, 11)),
        ("6", "C", "1", "03/03/2026 10:00", None, "7", "f3", at(3, 11)),
        ("6", "C", "1", "03/03/2026 10:00", None, "7", "f3", at(4, 11)),
    ]
    return spark.createDataFrame(rows, RAW)


def test_unusable_order_rows_carry_their_first_reason(orders):
    clean, rejected = quality.quarantine_order_lines(orders)
    assert rows_of(clean.select("invoice_no", "quantity").collect()) == [("1", "2"), ("1", "3")]
    assert rows_of(rejected.select("invoice_no", "reason").collect()) == [
        ("2", "bad_quantity"), ("3", "bad_quantity"), ("4", "bad_time"), ("5", "bad_location"),
        ("6", "missing_customer"), ("6", "missing_customer"),
    ]


def test_a_line_is_late_if_its_file_lands_after_the_run(orders):
    # Landing at the very end of the window is in time.
    got = quality.late_line_report(orders).collect()
    assert rows_of(got) == [(day(2), 4, 2, 50.0), (day(3), 3, 1, 33.3333)]


def test_files_and_keys_that_came_again(spark, orders):
    none = orders.limit(0)
    again = quality.redelivered_files(orders, none, none).select("feed", "source_file", "n_landings", "n_rows").collect()
    assert rows_of(again) == [("order", "f2", 2, 3), ("order", "f3", 2, 3)]
    assert rows_of(quality.conflicting_order_keys(orders).collect()) == [("1", "A", 2, 2, 2)]
    stats = quality.landing_file_stats(orders).select("source_file", "landed_at", "n_rows", "n_bad_quantity", "n_bad_time")
    assert rows_of(stats.where("source_file <> 'f3'").selectExpr("source_file", "day(landed_at)", "n_rows", "n_bad_quantity", "n_bad_time").collect()) == [
        ("f1", 2, 2, 1, 0), ("f2", 2, 1, 0, 0), ("f2", 3, 2, 0, 1),
    ]


def test_price_rows(spark):
    rows = [
        ("A", "a", None, "2026-03-01", "1.5", "f", at(1, 0)),
        ("A", "a", None, "2026-03-01", "1.50", "f", at(1, 0)),
        ("A", "a", None, "2026-03-04", "2", "f", at(1, 0)),
        ("A", "a", None, "2026-03-04", "free", "f", at(1, 0)),
        ("B", "b", None, "2026-02-30", "2", "f", at(1, 0)),
        (None, "b", None, "2026-03-01", "-2", "f", at(1, 0)),
        ("B", "b", None, "2026-03-01", "-2", "f", at(1, 0)),
    ]
    raw = spark.createDataFrame(rows, RAW_PRICES)
    _, rejected = quality.quarantine_price_rows(raw)
    assert rows_of(rejected.select("stock_code", "reason").collect()) == [
        ("A", "bad_price"), ("B", "bad_date"), ("B", "bad_price"), (None, "missing_product"),
    ]
    assert rows_of(quality.conflicting_price_rows(raw).collect()) == [("A", day(4), 2, 2.0)]
    gaps = quality.price_gaps(silver.load_prices(raw)).collect()
    assert rows_of(gaps) == [("A", day(2)), ("A", day(3))]


def test_locations_and_country_names(spark, orders):
    got = quality.location_decode(orders.selectExpr("country AS location")).collect()
    assert rows_of(got) == [
        ("07-03-9", 7, "03", "Unknown", 1), ("7", 7, None, "Unknown", 2), ("7-1", 7, "1", "North", 2),
        ("7-2", 7, "2", "South", 2), ("here", None, None, "Unknown", 1),
    ]
    names = spark.createDataFrame([(7, "Old"), (7, "New"), (8, "Same"), (9, None), (9, "One")], "country_id int, country_name string")
    assert rows_of(quality.country_renames(names).collect()) == [(7, 2, ("New", "Old"), "New")]


def test_the_latest_earlier_price_is_never_of_the_same_day(spark):
    prices = spark.createDataFrame(
        [("A", day(1), Decimal(1)), ("A", day(3), Decimal(3)), ("A", day(4), None), ("A", None, Decimal(9)), ("B", day(9), Decimal(2)),
         (None, day(1), Decimal(7))], PRICES)
    lines = spark.createDataFrame(
        [(str(i), code, 1, "ann", "7-1", ts) for i, (code, ts) in enumerate(
            [("A", at(1, 12)), ("A", at(2, 0)), ("A", at(3, 23)), ("A", at(4, 0)), ("A", at(9, 0)), ("B", at(9, 0)), ("C", at(9, 0)),
             (None, at(9, 0)), ("A", None)])], LINES)
    got = quality.latest_earlier_price(lines, prices)
    assert got.columns == [*lines.columns, "last_price_date", "last_unit_price"]
    found = {int(r.invoice_no): r.last_price_date and (r.last_price_date.day, int(r.last_unit_price)) for r in got.collect()}
    assert found == {0: None, 1: (1, 1), 2: (1, 1), 3: (3, 3), 4: (3, 3), 5: None, 6: None, 7: None, 8: None}


def test_earlier_prices_of_many_lines_equal_a_plain_search(spark):
    rnd = random.Random(1)
    prices = {(rnd.choice("AB"), day(rnd.randrange(1, 29))): Decimal(rnd.randrange(1, 99)) for _ in range(25)}
    lines = [(str(i), rnd.choice("AAAB"), 1, "c", "7-1", at(rnd.randrange(1, 31), rnd.randrange(24))) for i in range(500)]
    got = quality.latest_earlier_price(spark.createDataFrame(lines, LINES), spark.createDataFrame([(*k, p) for k, p in prices.items()], PRICES))
    want = {}
    for no, code, *_, ts in lines:
        earlier = [d for c, d in prices if c == code and d < ts.date()]
        want[no] = prices[code, max(earlier)] if earlier else None
    assert {r.invoice_no: r.last_unit_price for r in got.collect()} == want
