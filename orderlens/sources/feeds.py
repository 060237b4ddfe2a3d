"""Reading the landed feeds and carried state from a folder of Parquet tables.

A feed folder holds one Parquet table per name: the three raw feeds
(``order_feed``, ``price_feed``, ``country_feed``), the retry queue left by the
last run (``pending_queue``), and the sale items and invoice totals already
published (``sale_item_history``, ``published_sales``). Reads select columns by name, so Catalyst prunes the
scan to the columns a job uses and pushes its filters into the Parquet reader.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from orderlens import schemas

ORDER_FEED = "order_feed"
PRICE_FEED = "price_feed"
COUNTRY_FEED = "country_feed"
PENDING_QUEUE = "pending_queue"
SALE_ITEM_HISTORY = "sale_item_history"
PUBLISHED_SALES = "published_sales"

_COLUMNS = {
    ORDER_FEED: schemas.columns(schemas.RAW_ORDER),
    PRICE_FEED: schemas.columns(schemas.RAW_PRICE),
    COUNTRY_FEED: schemas.columns(schemas.RAW_COUNTRY),
    PENDING_QUEUE: schemas.columns(schemas.ORDER_LINE),
    SALE_ITEM_HISTORY: schemas.columns(schemas.SALE_ITEM),
    PUBLISHED_SALES: schemas.columns(schemas.SALE),
}


def table_path(base: str, name: str) -> str:
    return f"{base.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """One table of a feed folder, in the declared column order."""
    df = spark.read.parquet(table_path(base, name))
    return df.select(*_COLUMNS[name]) if name in _COLUMNS else df


def order_feed(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, ORDER_FEED)


def price_feed(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, PRICE_FEED)


def country_feed(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, COUNTRY_FEED)


def pending_queue(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, PENDING_QUEUE)


def sale_item_history(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, SALE_ITEM_HISTORY)


def published_sales(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, PUBLISHED_SALES)
