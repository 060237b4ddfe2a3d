"""Each business question on a few sales, with expected rows worked out by hand.

The rows hold ties, missing customers, places, times and totals.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from helpers import data_dir, rows_of
from orderlens.operators import reports
from orderlens.plans import gold
from orderlens.plans import reports as jobs

SALES = "invoice_no string, customer_id string, country string, region string, invoice_ts timestamp, total_price decimal(38,5)"
ITEMS = "invoice_no string, stock_code string, quantity int, price decimal(38,5), customer_id string"
PRICES = "stock_code string, product_name string, price_date date, unit_price decimal(18,5)"

DAY1, DAY2 = dt.date(2026, 3, 2), dt.date(2026, 3, 3)


def at(day, hour):
    return dt.datetime(day.year, day.month, day.day, hour, tzinfo=dt.timezone.utc)


@pytest.fixture(scope="module")
def sales(spark):
    rows = [
        ("1", "ann", "France", "North", at(DAY1, 9), Decimal(30)),
        ("2", "ann", "Spain", "North", at(DAY2, 9), Decimal(20)),
        ("3", "bob", "France", "North", at(DAY1, 10), Decimal(50)),
        ("4", "cyd", "France", None, at(DAY1, 9), None),
        ("5", "cyd", "France", "South", None, Decimal(10)),
        ("6", None, "Spain", "North", at(DAY2, 23), Decimal(90)),
    ]
    return spark.createDataFrame(rows, SALES)


@pytest.fixture(scope="module")
def items(spark):
    rows = [
        ("1", "A", 2, Decimal(10), "ann"),
        ("1", "B", 1, Decimal(20), "ann"),
        ("2", "A", 3, Decimal(20), "ann"),
        ("3", "A", None, None, "bob"),
        ("6", "B", 4, Decimal(90), None),
    ]
    return spark.createDataFrame(rows, ITEMS)


@pytest.fixture(scope="module")
def prices(spark):
    day = dt.date(2026, 3, 1)
    rows = [("A", "Ant", day + dt.timedelta(k), p) for k, p in enumerate([Decimal(10), None, Decimal(15), Decimal(12)])]
    rows += [("B", "Bee", day, Decimal(0)), ("B", "Bee", DAY1, Decimal(5)), ("B", "Bee", None, Decimal(7))]
    return spark.createDataFrame(rows, PRICES)


QUESTIONS = [
    # Ann and Bob spent the same: the smaller name comes first.
    (reports.top_buyers_global, [("ann", 50, 1), ("bob", 50, 2), ("cyd", 10, 3)]),
    (
        reports.top_buyers_by_country,
        [("France", "bob", 50, 1), ("France", "ann", 30, 2), ("France", "cyd", 10, 3), ("Spain", "ann", 20, 1)],
    ),
    (
        reports.top_buyers_by_region,
        [
            ("France", "North", "bob", 50, 1),
            ("France", "North", "ann", 30, 2),
            ("France", "South", "cyd", 10, 1),
            ("France", None, "cyd", None, 1),
            ("Spain", "North", "ann", 20, 1),
        ],
    ),
    (reports.multi_country_buyers, [(3, 1, 33.3333)]),
    # A missing region is a place of its own.
    (reports.multi_region_buyers, [(3, 2, 66.6667)]),
    (reports.spend_by_country, [("France", 90, 45.0), ("Spain", 110, 55.0)]),
    (reports.country_spend_rank, [("Spain", 110, 1), ("France", 90, 2)]),
    (
        reports.region_spend_share,
        [("France", "North", 80, 88.8889), ("France", "South", 10, 11.1111), ("France", None, None, None), ("Spain", "North", 110, 100.0)],
    ),
    (reports.orders_per_customer, [(2, 2), (1, 1)]),
    (reports.activity_by_hour, [(9, 3, 2), (10, 1, 1), (23, 1, 0)]),
    (reports.activity_by_date, [(DAY1, 3, 3), (DAY2, 2, 1)]),
    (reports.customer_lifetime_spend, [("ann", 50), ("bob", 50), ("cyd", 10)]),
    (
        reports.customer_daily_spend,
        [("ann", DAY1, 30), ("ann", DAY2, 20), ("bob", DAY1, 50), ("cyd", DAY1, None), ("cyd", None, 10)],
    ),
]


def as_decimals(rows):
    """Whole numbers and decimals compare equal however they are written."""
    return rows_of([tuple(float(x) if isinstance(x, (int, Decimal)) else x for x in r) for r in rows])


@pytest.mark.parametrize("question, expected", QUESTIONS, ids=lambda x: getattr(x, "__name__", ""))
def test_questions_about_sales(sales, question, expected):
    assert as_decimals(question(sales).collect()) == as_decimals(expected)


def test_invoices_are_numbered_by_time_with_missing_times_last(sales):
    got = reports.customer_invoice_history(sales).select("customer_id", "invoice_no", "invoice_seq").collect()
    assert rows_of(got) == rows_of([("ann", "1", 1), ("ann", "2", 2), ("bob", "3", 1), ("cyd", "4", 1), ("cyd", "5", 2)])


def test_questions_about_items(items):
    assert rows_of(reports.items_per_order(items).collect()) == rows_of([(2, 1), (1, 3)])
    assert rows_of(reports.items_per_order(items, "units").collect()) == rows_of([(3, 2), (4, 1), (None, 1)])
    assert rows_of(reports.customer_articles(items).collect()) == rows_of([("ann", 6), ("bob", None)])


def test_questions_about_prices(prices):
    assert reports.price_trend(prices).count() == 6 and reports.price_trend(prices, "B").count() == 2
    changes = reports.price_change_pct(prices)
    # The day without a price is skipped; no change is given from a price of zero.
    assert as_decimals(changes.select("stock_code", "unit_price", "pct_change").collect()) == as_decimals(
        [("A", 10, None), ("A", 15, 50.0), ("A", 12, -20.0), ("B", 0, None), ("B", 5, None)]
    )
    (only,) = reports.price_volatility(changes).collect()
    assert (only.stock_code, only.n_changes, only.max_abs_pct) == ("A", 2, 50.0)
    assert only.stddev_pct == pytest.approx(49.4975, abs=1e-4)


def test_stored_gold_answers_as_the_feeds_do(spark, tmp_path):
    base, gold_dir = data_dir("sf0.001"), str(tmp_path / "gold")
    gold.build_sales(spark, base, gold_dir)
    for job in (
        jobs.spend_by_country,
        jobs.activity_by_hour,
        jobs.customer_invoice_history,
        jobs.items_per_order,
        jobs.customer_articles,
        jobs.product_daily_revenue,
        jobs.price_change_pct,
    ):
        stored, built = job(spark, base, gold_dir=gold_dir), job(spark, base)
        assert stored.columns == built.columns
        assert rows_of(stored.collect()) == rows_of(built.collect()), job.__name__
