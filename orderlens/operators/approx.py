"""Sketch-based summaries for dashboards over very large order volumes.

All three aggregate with mergeable per-partition states, so they take one
partial-aggregation pass and a shuffle of small states, never of raw rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# log2 of the HLL sketch size: about 0.8% relative error, and counts below a
# few thousand are held as exact hash lists.
HLL_LG_K = 14
# Rank accuracy of the quantile summaries: a rank error of at most n / 10000.
QUANTILE_ACCURACY = 10_000
QUANTILES = (0.25, 0.5, 0.75, 0.99)


def approx_daily_buyers(sales: DataFrame) -> DataFrame:
    """Distinct buyers per UTC day from a DataSketches HLL sketch per day."""
    rows = sales.where(F.col("invoice_ts").isNotNull() & F.col("customer_id").isNotNull())
    sketches = rows.groupBy(F.to_date("invoice_ts").alias("date")).agg(
        F.hll_sketch_agg("customer_id", HLL_LG_K).alias("_sketch")
    )
    return sketches.select("date", F.hll_sketch_estimate("_sketch").cast("bigint").alias("n_customers_approx"))


def approx_product_quantity_quantiles(items: DataFrame) -> DataFrame:
    """Per product: line count and the quartiles and 99th percentile of quantity."""
    rows = items.where(F.col("quantity").isNotNull())
    per_product = rows.groupBy("stock_code").agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("quantity", list(QUANTILES), QUANTILE_ACCURACY).alias("_q"),
    )
    return per_product.select(
        "stock_code",
        "n",
        *[F.col("_q")[i].cast("int").alias(name) for i, name in enumerate(("q25", "q50", "q75", "q99"))],
    )


def heavy_hitter_products(raw_orders: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` products with the most raw order rows.

    Counting per product is a partial aggregation whose state is one counter
    per product, so exact counts cost what a sketch would; the top ``k`` is then
    taken per partition before the final merge.
    """
    counts = raw_orders.where(F.col("stock_code").isNotNull()).groupBy("stock_code").agg(
        F.count(F.lit(1)).alias("n_lines_est")
    )
    return counts.orderBy(F.col("n_lines_est").desc(), F.col("stock_code").asc()).limit(k)
