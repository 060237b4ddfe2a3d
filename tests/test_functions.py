"""Typing and decoding expressions on hand-made values."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from orderlens.functions import (
    country_id_of,
    file_stamp_date,
    html_escape,
    line_amount,
    parse_invoice_ts,
    parse_price_date,
    parse_quantity,
    parse_unit_price,
    region_id_of,
    region_of,
)


def one_column(spark, values, expr, kind="string"):
    df = spark.createDataFrame([(v,) for v in values], f"v {kind}")
    return [r[0] for r in df.select(expr(F.col("v"))).collect()]


def test_quantity_is_a_32_bit_integer_or_null(spark):
    values = [" 12", "2.7", "x", "", None, "0", "-3", "4000000000", "7"]
    assert one_column(spark, values, parse_quantity) == [12, None, None, None, None, 0, -3, None, 7]


def test_invoice_time_reads_day_first_and_rejects_impossible_dates(spark):
    values = ["06/04/2025 10:49", "31/02/2026 10:00", "2026-03-15 20:47", None]
    assert one_column(spark, values, parse_invoice_ts) == [dt.datetime(2025, 4, 6, 10, 49), None, None, None]


def test_unit_price_rounds_half_up_and_overflows_to_null(spark):
    values = ["1.234565", "100000", " 6.27 ", "N/A", "", "-2.5", None]
    assert one_column(spark, values, parse_unit_price) == [
        Decimal("1.23457"), None, Decimal("6.27000"), None, None, Decimal("-2.50000"), None
    ]


def test_price_date(spark):
    assert one_column(spark, ["2026-02-30", "2026-03-01", None], parse_price_date) == [
        None, dt.date(2026, 3, 1), None
    ]


def test_locations_decode_to_country_and_region(spark):
    values = ["7-1", "007-2", "7", "7-01", "x-1", None, "05514-3", "5514-", "1-2-3"]
    assert one_column(spark, values, country_id_of) == [7, 7, 7, 7, None, None, 5514, 5514, 1]
    assert one_column(spark, values, region_id_of) == ["1", "2", None, "01", "1", None, "3", "", "2"]
    assert one_column(spark, values, region_of) == [
        "North", "South", "Unknown", "Unknown", "North", "Unknown", "East", "Unknown", "South"
    ]


def test_line_amount_is_exact(spark):
    df = spark.createDataFrame([(3, Decimal("1.23457")), (None, Decimal("1")), (2, None)], "q int, p decimal(10,5)")
    out = df.select(line_amount("q", "p").alias("a"))
    assert out.schema["a"].dataType.simpleString() == "decimal(21,5)"
    assert [r.a for r in out.collect()] == [Decimal("3.70371"), None, None]


def test_html_escape(spark):
    assert one_column(spark, ["<b>", "a&b", "\"q\"", None], html_escape) == ["&lt;b&gt;", "a&amp;b", "&quot;q&quot;", None]


def test_file_stamp_date(spark):
    values = ["/landing/logs/feed-00/logs_20260304_050001.csv", "products_20260225_000016.csv", "other.csv"]
    assert one_column(spark, values, file_stamp_date) == [dt.date(2026, 3, 4), dt.date(2026, 2, 25), None]
