"""Report jobs over stored gold tables, or over a feed folder.

Each function takes the session and the feed folder and returns the report's
DataFrame. With ``gold_dir``, the folder that the gold jobs publish to, it reads
the tables stored there; without, gold is built from the feeds in the same plan.
Other parameters default to the whole population (all customers, all
products) and to the top ten where a ranking is asked for.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from orderlens.operators import reports
from orderlens.plans import gold, inputs
from orderlens.session import materialize, use_utc
from orderlens.sources import sinks


def _stored(spark: SparkSession, gold_dir: str, table: str) -> DataFrame:
    use_utc(spark)
    return sinks.read_parquet(spark, f"{gold_dir}/{table}").drop(gold.DAY)


def _sales(spark: SparkSession, base: str, gold_dir: str | None) -> DataFrame:
    return _stored(spark, gold_dir, gold.SALES_TABLE) if gold_dir else inputs.sales(spark, base)


def _items(spark: SparkSession, base: str, gold_dir: str | None) -> DataFrame:
    return _stored(spark, gold_dir, gold.SALE_ITEMS_TABLE) if gold_dir else inputs.priced_lines(spark, base)


def _prices(spark: SparkSession, base: str, gold_dir: str | None) -> DataFrame:
    return _stored(spark, gold_dir, gold.PRODUCTS_TABLE) if gold_dir else inputs.silver_inputs(spark, base).prices


def top_buyers_global(spark: SparkSession, base: str, n: int = 10, gold_dir: str | None = None) -> DataFrame:
    return reports.top_buyers_global(_sales(spark, base, gold_dir), n)


def top_buyers_by_country(spark: SparkSession, base: str, n: int = 10, gold_dir: str | None = None) -> DataFrame:
    return reports.top_buyers_by_country(_sales(spark, base, gold_dir), n)


def top_buyers_by_region(spark: SparkSession, base: str, n: int = 10, gold_dir: str | None = None) -> DataFrame:
    return reports.top_buyers_by_region(_sales(spark, base, gold_dir), n)


def multi_country_buyers(spark: SparkSession, base: str, gold_dir: str | None = None) -> DataFrame:
    return reports.multi_country_buyers(_sales(spark, base, gold_dir))


def multi_region_buyers(spark: SparkSession, base: str, gold_dir: str | None = None) -> DataFrame:
    return reports.multi_region_buyers(_sales(spark, base, gold_dir))


def spend_by_country(spark: SparkSession, base: str, gold_dir: str | None = None) -> DataFrame:
    return reports.spend_by_country(_sales(spark, base, gold_dir))


def country_spend_rank(spark: SparkSession, base: str, gold_dir: str | None = None) -> DataFrame:
    return reports.country_spend_rank(_sales(spark, base, gold_dir))


def region_spend_share(spark: SparkSession, base: str, gold_dir: str | None = None) -> DataFrame:
    return reports.region_spend_share(_sales(spark, base, gold_dir))


def orders_per_customer(spark: SparkSession, base: str, gold_dir: str | None = None) -> DataFrame:
    return reports.orders_per_customer(_sales(spark, base, gold_dir))


def items_per_order(spark: SparkSession, base: str, measure: str = "lines", gold_dir: str | None = None) -> DataFrame:
    return reports.items_per_order(_items(spark, base, gold_dir), measure)


def price_trend(spark: SparkSession, base: str, stock_code: str | None = None, gold_dir: str | None = None) -> DataFrame:
    return reports.price_trend(_prices(spark, base, gold_dir), stock_code)


def price_change_pct(spark: SparkSession, base: str, gold_dir: str | None = None) -> DataFrame:
    return reports.price_change_pct(_prices(spark, base, gold_dir))


def price_volatility(spark: SparkSession, base: str, gold_dir: str | None = None) -> DataFrame:
    return reports.price_volatility(reports.price_change_pct(_prices(spark, base, gold_dir)))


def activity_by_hour(spark: SparkSession, base: str, gold_dir: str | None = None) -> DataFrame:
    return reports.activity_by_hour(_sales(spark, base, gold_dir))


def activity_by_date(spark: SparkSession, base: str, customer_id: str | None = None, gold_dir: str | None = None) -> DataFrame:
    return reports.activity_by_date(_sales(spark, base, gold_dir), customer_id)


def customer_lifetime_spend(spark: SparkSession, base: str, gold_dir: str | None = None) -> DataFrame:
    return reports.customer_lifetime_spend(_sales(spark, base, gold_dir))


def customer_daily_spend(spark: SparkSession, base: str, gold_dir: str | None = None) -> DataFrame:
    return reports.customer_daily_spend(_sales(spark, base, gold_dir))


def customer_articles(spark: SparkSession, base: str, gold_dir: str | None = None) -> DataFrame:
    return reports.customer_articles(_items(spark, base, gold_dir))


def customer_invoice_history(spark: SparkSession, base: str, customer_id: str | None = None, gold_dir: str | None = None) -> DataFrame:
    """Numbering reads the sales twice (day counts, then numbers), so they are written once first."""
    return reports.customer_invoice_history(materialize(spark, _sales(spark, base, gold_dir), "sales"), customer_id)


def product_sales_summary(spark: SparkSession, base: str, gold_dir: str | None = None) -> DataFrame:
    return reports.product_sales_summary(_items(spark, base, gold_dir))


def daily_country_revenue(spark: SparkSession, base: str, gold_dir: str | None = None) -> DataFrame:
    return reports.daily_country_revenue(_sales(spark, base, gold_dir))


def customer_home_country(spark: SparkSession, base: str, gold_dir: str | None = None) -> DataFrame:
    return reports.customer_home_country(_sales(spark, base, gold_dir))


def product_daily_revenue(spark: SparkSession, base: str, gold_dir: str | None = None) -> DataFrame:
    return reports.product_daily_revenue(_items(spark, base, gold_dir))
