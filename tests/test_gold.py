"""Cleaning, pricing, totals and retries on small hand-made feeds."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from orderlens import schemas
from orderlens.operators import gold, silver

D1 = dt.datetime(2026, 3, 2, 10, 0)
LANDED = dt.datetime(2026, 3, 2, 12, 0)


def raw_orders(spark, rows):
    return spark.createDataFrame([(*r, "logs_20260302_120000.csv", LANDED) for r in rows], schemas.RAW_ORDER)


def countries(spark, rows):
    return silver.load_countries(
        spark.createDataFrame([(*r, "countries_20260301_000000.csv", LANDED) for r in rows], schemas.RAW_COUNTRY)
    )


def prices(spark, rows):
    return silver.load_prices(
        spark.createDataFrame([(*r, "products_20260302_000000.csv", LANDED) for r in rows], schemas.RAW_PRICE)
    )


def empty_queue(spark):
    return spark.createDataFrame([], schemas.ORDER_LINE)


def test_conflicting_duplicates_keep_the_lowest_quantity(spark):
    rows = [("1", "A", q, "02/03/2026 10:00", "c", "7-1") for q in ("3", "1", None)]
    kept = silver.load_order_lines(raw_orders(spark, rows)).collect()
    assert [r.quantity for r in kept] == [1]


def test_bad_values_become_null_and_rows_stay(spark):
    rows = [("1", "A", "x", "31/02/2026 10:00", None, None), ("2", "A", " 12", "02/03/2026 10:05", "c", "7-1")]
    kept = {r.invoice_no: r for r in silver.load_order_lines(raw_orders(spark, rows)).collect()}
    assert kept["1"].quantity is None and kept["1"].invoice_ts is None
    assert kept["2"].quantity == 12


def test_stray_headers_dropped_and_renames_kept(spark):
    dim = countries(spark, [("CountryID", "CountryName"), (" 7 ", "Alpha"), ("7", "Beta"), ("7", "Alpha"), ("8", None)])
    assert sorted((r.country_id, r.country_name) for r in dim.collect()) == [(7, "Alpha"), (7, "Beta"), (8, None)]
    names = {r.country_id: r.country for r in gold.country_names(dim).collect()}
    assert names == {7: "Alpha", 8: None}


def test_renamed_country_never_doubles_a_line(spark):
    dim = countries(spark, [("7", "Alpha"), ("7", "Beta")])
    lines = silver.load_order_lines(raw_orders(spark, [("1", "A", "2", "02/03/2026 10:00", "c", "7-1")]))
    enriched = gold.enrich_geography(lines, gold.country_names(dim)).collect()
    assert [(r.country, r.region) for r in enriched] == [("Alpha", "North")]


def test_invoice_total_counts_each_line_once_unless_fanout(spark):
    dim = countries(spark, [("7", "Alpha")])
    price = prices(spark, [("A", "a", "x", "2026-03-02", "10.00"), ("B", "b", "x", "2026-03-02", "5.00")])
    lines = silver.load_order_lines(
        raw_orders(spark, [("1", "A", "2", "02/03/2026 10:00", "c", "7-1"), ("1", "B", "1", "02/03/2026 10:00", "c", "7-1")])
    )
    enriched = gold.enrich_geography(lines, gold.country_names(dim))
    priced = gold.price_lines(enriched, price)
    assert [r.total_price for r in gold.invoice_totals(priced).collect()] == [Decimal("25.00000")]
    assert [r.total_price for r in gold.invoice_totals_fanout(priced, enriched).collect()] == [Decimal("50.00000")]


def test_missing_price_is_unpriced_not_carried_forward(spark):
    dim = countries(spark, [("7", "Alpha")])
    price = prices(spark, [("A", "a", "x", "2026-03-01", "10.00")])
    lines = silver.load_order_lines(raw_orders(spark, [("1", "A", "2", "02/03/2026 10:00", "c", "7-1")]))
    enriched = gold.enrich_geography(lines, gold.country_names(dim))
    assert gold.price_lines(enriched, price).count() == 0
    assert [r.invoice_no for r in gold.unpriced_lines(enriched, price).collect()] == ["1"]


def test_unknown_countries_are_parked_and_released_at_the_original_day(spark):
    price = prices(spark, [("A", "a", "x", "2026-03-02", "10.00"), ("A", "a", "x", "2026-03-03", "99.00")])
    rows = [("1", "A", "2", "02/03/2026 10:00", "c", "9-1"), ("2", "A", "1", "02/03/2026 10:00", "c", "x-1"),
            ("3", "A", "1", "02/03/2026 10:00", "c", None), ("4", "A", "1", "02/03/2026 10:00", "c", "7-2")]
    lines = gold.merge_lines(silver.type_order_lines(raw_orders(spark, rows)), empty_queue(spark))
    day1 = gold.country_names(countries(spark, [("7", "Alpha")]))
    parked = gold.park_unmatched(lines, day1)
    assert sorted(r.invoice_no for r in parked.collect()) == ["1", "2", "3"]
    day2 = gold.country_names(countries(spark, [("7", "Alpha"), ("9", "Nine")]))
    replay = {r.invoice_no: (r.status, r.price) for r in gold.replay_pending(parked, day2, price).collect()}
    assert replay == {"1": ("priced", Decimal("20.00000")), "2": ("pending", None), "3": ("pending", None)}


def test_every_line_is_priced_unpriced_or_parked(spark):
    dim = countries(spark, [("7", "Alpha")])
    price = prices(spark, [("A", "a", "x", "2026-03-02", "1.5")])
    rows = [("1", "A", "2", "02/03/2026 10:00", "c", "7-1"), ("2", "B", "1", "02/03/2026 10:00", "c", "7-1"),
            ("3", "A", "1", "02/03/2026 10:00", "c", "5-1"), ("4", "A", "1", None, "c", "7-1")]
    lines = gold.merge_lines(silver.type_order_lines(raw_orders(spark, rows)), empty_queue(spark))
    status = {r.invoice_no: r.status for r in gold.classify_lines(lines, gold.country_names(dim), price).collect()}
    assert status == {"1": "priced", "2": "unpriced", "3": "pending", "4": "unpriced"}
