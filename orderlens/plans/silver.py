"""Load jobs: raw feeds to silver tables.

Each job types and deduplicates a whole feed and appends only the keys its
silver table does not hold yet, so a rerun over the same files changes nothing.
``warehouse`` is the folder holding the silver tables; when omitted, a fresh
folder under the session's shared folder is used and the job starts empty.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StructField, StructType

from orderlens import schemas
from orderlens.functions.timing import as_utc, ts_literal, window_bounds
from orderlens.operators import silver
from orderlens.session import fresh_dir, use_utc
from orderlens.sources import csv, feeds, sinks

ORDER_LINES_TABLE = "order_lines"
PRICES_TABLE = "prices"
COUNTRIES_TABLE = "countries"

# Partition columns of the silver tables: the invoice day and the price day.
ORDER_DAY = "invoice_day"

# Default run time for the scheduled-run jobs when none is given.
DEFAULT_AS_OF = "2026-03-15 12:05:00"


def _warehouse(spark: SparkSession, warehouse: str | None) -> str:
    return warehouse or fresh_dir(spark, "warehouse")


def store_order_lines(spark: SparkSession, lines: DataFrame, warehouse: str) -> DataFrame:
    """Appends new (invoice_no, stock_code) keys to the silver order-line table,
    partitioned by invoice day; returns the stored lines."""
    batch = lines.select(*schemas.columns(schemas.ORDER_LINE)).withColumn(ORDER_DAY, F.to_date("invoice_ts"))
    stored = sinks.append_new_keys(
        spark, batch, f"{warehouse}/{ORDER_LINES_TABLE}", schemas.ORDER_LINE_KEY, partition_by=ORDER_DAY
    )
    return stored.select(*schemas.columns(schemas.ORDER_LINE))


def load_logs(spark: SparkSession, base: str, warehouse: str | None = None) -> DataFrame:
    """Every raw order line typed, one per (invoice_no, stock_code), into silver."""
    use_utc(spark)
    lines = silver.load_order_lines(feeds.order_feed(spark, base))
    return store_order_lines(spark, lines, _warehouse(spark, warehouse))


def load_products(spark: SparkSession, base: str, warehouse: str | None = None) -> DataFrame:
    """Every daily price row typed, one per (stock_code, price_date), into silver."""
    use_utc(spark)
    prices = silver.load_prices(feeds.price_feed(spark, base)).select(*schemas.columns(schemas.PRICE))
    stored = sinks.append_new_keys(
        spark, prices, f"{_warehouse(spark, warehouse)}/{PRICES_TABLE}", schemas.PRICE_KEY,
        partition_by="price_date",
    )
    return stored.select(*schemas.columns(schemas.PRICE))


def load_countries(spark: SparkSession, base: str, warehouse: str | None = None) -> DataFrame:
    """Insert-only country dimension: each typed (id, name) stored once."""
    use_utc(spark)
    countries = silver.load_countries(feeds.country_feed(spark, base))
    return sinks.append_new_keys(
        spark, countries, f"{_warehouse(spark, warehouse)}/{COUNTRIES_TABLE}", schemas.COUNTRY_KEY
    )


def window_order_lines(spark: SparkSession, base: str, as_of: dt.datetime,
                       landed_only: bool = False) -> DataFrame:
    """The typed, deduplicated lines of one run window [start, end).

    Every file is read, whatever day it is named for, so windows that cross
    midnight are covered. With ``landed_only`` only files that had arrived by
    as_of count, as in a scheduled run.
    """
    start, end = window_bounds(as_of)
    raw = feeds.order_feed(spark, base)
    if landed_only:
        raw = silver.landed_by(raw, as_of)
    typed = silver.type_order_lines(raw)
    ts = F.col("invoice_ts")
    in_window = typed.where((ts >= ts_literal(start)) & (ts < ts_literal(end)))
    return silver.dedup_order_lines(in_window)


def load_logs_window(spark: SparkSession, base: str, as_of: dt.datetime | str = DEFAULT_AS_OF,
                     warehouse: str | None = None) -> DataFrame:
    """Loads one four-hour run window of order lines into silver; reruns add nothing."""
    use_utc(spark)
    lines = window_order_lines(spark, base, as_utc(as_of))
    stored = store_order_lines(spark, lines, _warehouse(spark, warehouse))
    start, end = window_bounds(as_of)
    ts = F.col("invoice_ts")
    return stored.where((ts >= ts_literal(start)) & (ts < ts_literal(end)))


def filter_recent_hours(spark: SparkSession, base: str, as_of: dt.datetime | str = DEFAULT_AS_OF) -> DataFrame:
    """Typed lines whose hour of day is one of the four before the run's hour, any date."""
    use_utc(spark)
    lines = silver.load_order_lines(feeds.order_feed(spark, base))
    return silver.filter_recent_hours(lines, as_utc(as_of))


def filter_time_window(spark: SparkSession, base: str, as_of: dt.datetime | str = DEFAULT_AS_OF) -> DataFrame:
    """Typed lines inside the run window, both ends included."""
    use_utc(spark)
    lines = silver.load_order_lines(feeds.order_feed(spark, base))
    return silver.filter_time_window(lines, as_utc(as_of))


def load_landed_day(spark: SparkSession, landed_root: str, feed: str, day: dt.date | str,
                    warehouse: str) -> DataFrame:
    """Loads one day's folder of landed CSV files (``landed_root/yyyy/MM/dd``) into silver.

    ``feed`` is ``order``, ``price`` or ``country``. A missing day is an empty
    batch; keys already stored are skipped, so reloading a day adds nothing.
    """
    use_utc(spark)
    raw = csv.scan_csv_day(spark, landed_root, day, feed)
    if feed == "order":
        return store_order_lines(spark, silver.load_order_lines(raw), warehouse)
    if feed == "price":
        prices = silver.load_prices(raw).select(*schemas.columns(schemas.PRICE))
        return sinks.append_new_keys(
            spark, prices, f"{warehouse}/{PRICES_TABLE}", schemas.PRICE_KEY, partition_by="price_date"
        ).select(*schemas.columns(schemas.PRICE))
    if feed == "country":
        return sinks.append_new_keys(
            spark, silver.load_countries(raw), f"{warehouse}/{COUNTRIES_TABLE}", schemas.COUNTRY_KEY
        )
    raise ValueError(f"unknown feed {feed!r}")


def ensure_silver_tables(spark: SparkSession, database: str) -> None:
    """Creates the silver catalog tables if absent: countries, prices by day,
    order lines by invoice day, and the retry queue."""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database}")
    sinks.ensure_table(spark, f"{database}.{COUNTRIES_TABLE}", schemas.COUNTRY)
    sinks.ensure_table(spark, f"{database}.{PRICES_TABLE}", schemas.PRICE, ["price_date"])
    lines = StructType([*schemas.ORDER_LINE.fields, StructField(ORDER_DAY, DateType(), True)])
    sinks.ensure_table(spark, f"{database}.{ORDER_LINES_TABLE}", lines, [ORDER_DAY])
    sinks.ensure_table(spark, f"{database}.pending_queue", schemas.ORDER_LINE)
