"""Raw feeds to typed silver rows.

Typing never drops a row for a bad value (countries excepted: a row without a
readable id is a stray header or junk). Deduplication keeps one row per table
key, chosen deterministically.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens import schemas
from orderlens.functions import (
    parse_int,
    parse_invoice_ts,
    parse_price_date,
    parse_quantity,
    parse_unit_price,
)
from orderlens.functions.timing import RUN_HOURS, ts_literal, window_bounds
from orderlens.operators.dedup import keep_first


def type_order_lines(raw: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Raw order rows as typed order lines, one per raw row (not deduplicated);
    ``keep`` names raw columns carried along (such as ``landed_at``)."""
    return raw.select(
        "invoice_no",
        "stock_code",
        parse_quantity("quantity").alias("quantity"),
        "customer_id",
        F.col("country").alias("location"),
        parse_invoice_ts("invoice_date").alias("invoice_ts"),
        *keep,
    )


def dedup_order_lines(lines: DataFrame) -> DataFrame:
    """One line per (invoice_no, stock_code); quantities are never added up."""
    return keep_first(lines, schemas.ORDER_LINE_KEY, schemas.ORDER_LINE_PREFERENCE)


def load_order_lines(raw: DataFrame) -> DataFrame:
    return dedup_order_lines(type_order_lines(raw))


def type_prices(raw: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    return raw.select(
        "stock_code",
        "product_name",
        "product_description",
        parse_unit_price("unit_price").alias("unit_price"),
        parse_price_date("price_date").alias("price_date"),
        *keep,
    )


def dedup_prices(prices: DataFrame) -> DataFrame:
    """One row per (stock_code, price_date): the lowest price, then name, then description."""
    return keep_first(prices, schemas.PRICE_KEY, schemas.PRICE_PREFERENCE)


def load_prices(raw: DataFrame) -> DataFrame:
    return dedup_prices(type_prices(raw))


def type_countries(raw: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Typed countries; rows without a readable id (stray headers) are dropped."""
    return (
        raw.select(parse_int("country_id").alias("country_id"), "country_name", *keep)
        .where(F.col("country_id").isNotNull())
    )


def dedup_countries(countries: DataFrame) -> DataFrame:
    return countries.dropDuplicates(list(schemas.COUNTRY_KEY))


def load_countries(raw: DataFrame) -> DataFrame:
    return dedup_countries(type_countries(raw))


def landed_by(raw: DataFrame, as_of: dt.datetime) -> DataFrame:
    """Feed rows whose file had arrived at ``as_of``."""
    return raw.where(F.col("landed_at") <= ts_literal(as_of))


def filter_recent_hours(lines: DataFrame, as_of: dt.datetime, hours: int = RUN_HOURS) -> DataFrame:
    """Lines whose hour of day is one of the ``hours`` hours before as_of's hour,
    whatever their date; NULL times are dropped."""
    h = as_of.hour
    wanted = sorted({(h - k) % 24 for k in range(1, hours + 1)})
    return lines.where(F.hour("invoice_ts").isin(wanted))


def filter_time_window(lines: DataFrame, as_of: dt.datetime, hours: int = RUN_HOURS,
                       closed: str = "both") -> DataFrame:
    """Lines with start <= invoice_ts <= end (``closed="left"``: < end)."""
    start, end = window_bounds(as_of, hours)
    ts = F.col("invoice_ts")
    upper = ts <= ts_literal(end) if closed == "both" else ts < ts_literal(end)
    return lines.where((ts >= ts_literal(start)) & upper)
