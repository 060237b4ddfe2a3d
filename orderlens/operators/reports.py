"""Business questions over gold sales, sale items and prices.

Spend is ``sum(total_price)`` with NULL totals skipped. Buyer questions leave
out rows without a customer. Percentages run from 0 to 100, rounded half up to
four decimals. Every question aggregates first (with a map-side partial step)
and only then ranks or shares, so windows run over small aggregated results.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from orderlens.functions import pct
from orderlens.operators.ordering import number_rows, top_n

SPEND = DecimalType(38, 5)


def _spend() -> F.Column:
    return F.sum("total_price").cast(SPEND).alias("total_spent")


def _buyers(sales: DataFrame) -> DataFrame:
    return sales.where(F.col("customer_id").isNotNull())


def _by_spend() -> list:
    return [F.col("total_spent").desc_nulls_last(), F.col("customer_id").asc_nulls_last()]


def top_buyers_global(sales: DataFrame, n: int = 10) -> DataFrame:
    spend = _buyers(sales).groupBy("customer_id").agg(_spend())
    return top_n(spend, [], _by_spend(), n).select("customer_id", "total_spent", F.col("rank").cast("int"))


def top_buyers_by_country(sales: DataFrame, n: int = 10) -> DataFrame:
    spend = _buyers(sales).groupBy("country", "customer_id").agg(_spend())
    return top_n(spend, ["country"], _by_spend(), n).select(
        "country", "customer_id", "total_spent", F.col("rank").cast("int")
    )


def top_buyers_by_region(sales: DataFrame, n: int = 10) -> DataFrame:
    spend = _buyers(sales).groupBy("country", "region", "customer_id").agg(_spend())
    return top_n(spend, ["country", "region"], _by_spend(), n).select(
        "country", "region", "customer_id", "total_spent", F.col("rank").cast("int")
    )


def _share_of_multi(per_customer: DataFrame, places: str) -> DataFrame:
    return per_customer.agg(
        F.count(F.lit(1)).alias("buyers"),
        F.count_if(F.col(places) >= 2).alias("multi_buyers"),
    ).select("buyers", "multi_buyers", pct("multi_buyers", "buyers").alias("pct"))


def multi_country_buyers(sales: DataFrame) -> DataFrame:
    per_customer = _buyers(sales).groupBy("customer_id").agg(F.count_distinct("country").alias("places"))
    return _share_of_multi(per_customer, "places")


def multi_region_buyers(sales: DataFrame) -> DataFrame:
    """(country, region) pairs, NULLs comparing equal: distinct pairs first, then counted."""
    pairs = _buyers(sales).select("customer_id", "country", "region").distinct()
    per_customer = pairs.groupBy("customer_id").agg(F.count(F.lit(1)).alias("places"))
    return _share_of_multi(per_customer, "places")


def spend_by_country(sales: DataFrame) -> DataFrame:
    per_country = sales.groupBy("country").agg(_spend())
    grand = F.sum("total_spent").over(Window.partitionBy())
    return per_country.select("country", "total_spent", pct(F.col("total_spent"), grand).alias("pct"))


def country_spend_rank(sales: DataFrame) -> DataFrame:
    per_country = sales.groupBy("country").agg(_spend())
    w = Window.orderBy(F.col("total_spent").desc_nulls_last())
    return per_country.select("country", "total_spent", F.rank().over(w).cast("int").alias("rank"))


def region_spend_share(sales: DataFrame) -> DataFrame:
    per_region = sales.groupBy("country", "region").agg(_spend())
    country_total = F.sum("total_spent").over(Window.partitionBy("country"))
    return per_region.select("country", "region", "total_spent", pct(F.col("total_spent"), country_total).alias("pct"))


def orders_per_customer(sales: DataFrame) -> DataFrame:
    per_customer = _buyers(sales).groupBy("customer_id").agg(F.count_distinct("invoice_no").alias("n_orders"))
    return per_customer.groupBy("n_orders").agg(F.count(F.lit(1)).alias("n_customers"))


def items_per_order(items: DataFrame, measure: str = "lines") -> DataFrame:
    """Invoices by number of lines, or by units with ``measure="units"``."""
    if measure == "units":
        size = F.sum("quantity").cast("bigint")
    elif measure == "lines":
        size = F.count(F.lit(1))
    else:
        raise ValueError(f"measure must be 'lines' or 'units', not {measure!r}")
    per_invoice = items.groupBy("invoice_no").agg(size.alias("n_items"))
    return per_invoice.groupBy("n_items").agg(F.count(F.lit(1)).alias("n_orders"))


def price_trend(prices: DataFrame, stock_code: str | None = None) -> DataFrame:
    dated = prices.where(F.col("price_date").isNotNull())
    if stock_code is not None:
        dated = dated.where(F.col("stock_code") == stock_code)
    return dated.select("stock_code", "product_name", "price_date", "unit_price")


def price_change_pct(prices: DataFrame) -> DataFrame:
    """Change from the previous available price of the product (gaps skipped).

    The window holds one product's days, a few dozen rows however large the feed.
    """
    known = prices.where(F.col("price_date").isNotNull() & F.col("unit_price").isNotNull())
    prev = F.lag("unit_price").over(Window.partitionBy("stock_code").orderBy("price_date"))
    change = (F.lit(100) * (F.col("unit_price") - F.col("prev_price"))).cast("double") / F.col("prev_price").cast("double")
    return known.select("stock_code", "price_date", "unit_price", prev.alias("prev_price")).withColumn(
        "pct_change", F.round(F.when(F.col("prev_price") != 0, change), 4)
    )


def price_volatility(changes: DataFrame) -> DataFrame:
    moved = changes.where(F.col("pct_change").isNotNull())
    return moved.groupBy("stock_code").agg(
        F.count(F.lit(1)).alias("n_changes"),
        F.stddev_samp("pct_change").alias("stddev_pct"),
        F.max(F.abs("pct_change")).alias("max_abs_pct"),
    )


def _activity(sales: DataFrame, key: F.Column, name: str) -> DataFrame:
    timed = sales.where(F.col("invoice_ts").isNotNull())
    return timed.groupBy(key.alias(name)).agg(
        F.count_distinct("invoice_no").alias("n_orders"),
        F.count_distinct("customer_id").alias("n_customers"),
    )


def activity_by_hour(sales: DataFrame) -> DataFrame:
    return _activity(sales, F.hour("invoice_ts"), "hour")


def activity_by_date(sales: DataFrame, customer_id: str | None = None) -> DataFrame:
    if customer_id is not None:
        sales = sales.where(F.col("customer_id") == customer_id)
    return _activity(sales, F.to_date("invoice_ts"), "date")


def customer_lifetime_spend(sales: DataFrame) -> DataFrame:
    return _buyers(sales).groupBy("customer_id").agg(_spend())


def customer_daily_spend(sales: DataFrame) -> DataFrame:
    return _buyers(sales).groupBy("customer_id", F.to_date("invoice_ts").alias("date")).agg(_spend())


def customer_articles(priced: DataFrame) -> DataFrame:
    """Units per customer from priced lines, which carry their customer."""
    return _buyers(priced).groupBy("customer_id").agg(F.sum("quantity").cast("bigint").alias("n_articles"))


def customer_invoice_history(sales: DataFrame, customer_id: str | None = None) -> DataFrame:
    """Each customer's invoices numbered by time, then invoice, country, region.

    Numbered day by day with running offsets, so a wholesale buyer's many
    invoices are not sorted in one task.
    """
    rows = _buyers(sales)
    if customer_id is not None:
        rows = rows.where(F.col("customer_id") == customer_id)
    order = [F.col(c).asc_nulls_last() for c in ("invoice_ts", "invoice_no", "country", "region")]
    day = F.to_date("invoice_ts")
    return number_rows(
        rows, order, day, F.col("_order_bucket").asc_nulls_last(), "invoice_seq", ["customer_id"]
    ).select("invoice_no", "customer_id", "country", "region", "invoice_ts", "total_price", "invoice_seq")


def product_sales_summary(items: DataFrame) -> DataFrame:
    return items.groupBy("stock_code").agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.count_distinct("invoice_no").alias("n_invoices"),
        F.sum("quantity").cast("bigint").alias("units"),
        F.sum("price").cast(SPEND).alias("revenue"),
    )


def daily_country_revenue(sales: DataFrame) -> DataFrame:
    return sales.groupBy(F.to_date("invoice_ts").alias("date"), "country").agg(
        F.sum("total_price").cast(SPEND).alias("revenue"),
        F.count_distinct("invoice_no").alias("n_invoices"),
    )


def customer_home_country(sales: DataFrame) -> DataFrame:
    """Each customer's country with the most invoices, ties to the smallest name.

    One aggregation per customer: the smallest (-invoices, country) pair is the
    busiest country with ties broken by name, and the group size is the number
    of countries.
    """
    placed = sales.where(F.col("customer_id").isNotNull() & F.col("country").isNotNull())
    per_country = placed.groupBy("customer_id", "country").agg(F.count_distinct("invoice_no").alias("n_invoices"))
    best = per_country.groupBy("customer_id").agg(
        F.min(F.struct((-F.col("n_invoices")).alias("neg"), F.col("country").alias("country"))).alias("_best"),
        F.count(F.lit(1)).alias("n_countries"),
    )
    return best.select(
        "customer_id",
        F.col("_best.country").alias("country"),
        (-F.col("_best.neg")).alias("n_invoices"),
        "n_countries",
    )


def product_daily_revenue(items: DataFrame) -> DataFrame:
    """Per product and UTC day: lines, units and revenue of priced lines, the
    volume series to set beside each product's price series."""
    return items.groupBy("stock_code", F.to_date("invoice_ts").alias("date")).agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.sum("quantity").cast("bigint").alias("units"),
        F.sum("price").cast(SPEND).alias("revenue"),
    )
