"""Feed-quality, dimension and sketch reports over a feed folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.functions import line_amount
from orderlens.functions.timing import as_utc, ts_literal
from orderlens.operators import approx, corrections, gold, quality, silver
from orderlens.plans.inputs import priced_lines, sales, silver_inputs
from orderlens.session import fresh_dir, materialize, use_utc
from orderlens.sources import feeds, sinks

CLEAN = "clean"
QUARANTINE = "quarantine"


def _write_split(spark: SparkSession, clean: DataFrame, rejected: DataFrame, out: str) -> DataFrame:
    """Writes usable and rejected rows to separate folders; returns the rejected rows read back."""
    clean.write.mode("errorifexists").parquet(f"{out}/{CLEAN}")
    rejected.write.mode("errorifexists").parquet(f"{out}/{QUARANTINE}")
    return sinks.read_parquet(spark, f"{out}/{QUARANTINE}", rejected.schema).select(*rejected.columns)


def quarantine_order_lines(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Raw order rows that cannot be used, with the first reason, written apart from clean rows."""
    use_utc(spark)
    clean, rejected = quality.quarantine_order_lines(feeds.order_feed(spark, base))
    return _write_split(spark, clean, rejected, out or fresh_dir(spark, "order-quarantine"))


def quarantine_price_rows(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    use_utc(spark)
    clean, rejected = quality.quarantine_price_rows(feeds.price_feed(spark, base))
    return _write_split(spark, clean, rejected, out or fresh_dir(spark, "price-quarantine"))


def landing_file_stats(spark: SparkSession, base: str) -> DataFrame:
    use_utc(spark)
    return quality.landing_file_stats(feeds.order_feed(spark, base))


def late_line_report(spark: SparkSession, base: str) -> DataFrame:
    use_utc(spark)
    return quality.late_line_report(feeds.order_feed(spark, base))


def redelivered_files(spark: SparkSession, base: str) -> DataFrame:
    return quality.redelivered_files(
        feeds.order_feed(spark, base), feeds.price_feed(spark, base), feeds.country_feed(spark, base)
    )


def conflicting_order_keys(spark: SparkSession, base: str) -> DataFrame:
    use_utc(spark)
    return quality.conflicting_order_keys(feeds.order_feed(spark, base))


def conflicting_price_rows(spark: SparkSession, base: str) -> DataFrame:
    use_utc(spark)
    return quality.conflicting_price_rows(feeds.price_feed(spark, base))


def location_decode(spark: SparkSession, base: str) -> DataFrame:
    locations = (
        feeds.order_feed(spark, base).select(F.col("country").alias("location"))
        .unionByName(feeds.pending_queue(spark, base).select("location"))
    )
    return quality.location_decode(locations)


def country_renames(spark: SparkSession, base: str) -> DataFrame:
    return quality.country_renames(silver.load_countries(feeds.country_feed(spark, base)))


def unknown_country_exposure(spark: SparkSession, base: str) -> DataFrame:
    s = silver_inputs(spark, base)
    return quality.unknown_country_exposure(gold.park_unmatched(s.lines, s.names))


def country_release_backlog(spark: SparkSession, base: str, since="2026-03-01") -> DataFrame:
    """Countries arriving on or after the day ``since`` and the merged lines that waited for them."""
    s = silver_inputs(spark, base)
    start = ts_literal(since) if hasattr(since, "hour") else F.lit(since).cast("date").cast("timestamp")
    arrivals = quality.country_arrivals(feeds.country_feed(spark, base))
    return quality.country_release_backlog(s.lines, arrivals, start)


def price_gaps(spark: SparkSession, base: str) -> DataFrame:
    return quality.price_gaps(silver_inputs(spark, base).prices)


def unpriced_revenue_at_risk(spark: SparkSession, base: str) -> DataFrame:
    """Unpriced lines valued at their product's latest earlier price."""
    s = silver_inputs(spark, base)
    unpriced = gold.unpriced_lines(gold.enrich_geography(s.lines, s.names), s.prices).where(
        F.col("invoice_ts").isNotNull()
    )
    valued = quality.latest_earlier_price(materialize(spark, unpriced, "unpriced-lines"), s.prices)
    return valued.select(
        "invoice_no",
        "stock_code",
        "invoice_ts",
        "quantity",
        "last_price_date",
        "last_unit_price",
        line_amount("quantity", "last_unit_price").alias("amount"),
    )


def approx_daily_buyers(spark: SparkSession, base: str) -> DataFrame:
    return approx.approx_daily_buyers(sales(spark, base))


def approx_product_quantity_quantiles(spark: SparkSession, base: str) -> DataFrame:
    return approx.approx_product_quantity_quantiles(priced_lines(spark, base))


def heavy_hitter_products(spark: SparkSession, base: str) -> DataFrame:
    return approx.heavy_hitter_products(feeds.order_feed(spark, base))


def queue_age_report(spark: SparkSession, base: str, as_of=None) -> DataFrame:
    """How long the lines still parked have waited, at ``as_of`` (default: the
    last arrival of an order file, one aggregated value)."""
    use_utc(spark)
    s = silver_inputs(spark, base)
    parked = gold.park_unmatched(s.lines, s.names)
    if as_of is None:
        as_of = feeds.order_feed(spark, base).agg(F.max("landed_at")).first()[0]
    return quality.queue_age_report(parked, ts_literal(as_utc(as_of)))


def correct_closed_days(spark: SparkSession, base: str) -> DataFrame:
    """Invoices whose total differs from what their day had when it closed, as files came later."""
    use_utc(spark)
    queued = feeds.pending_queue(spark, base).withColumn("landed_at", F.lit(None).cast("timestamp"))
    rows = silver.type_order_lines(feeds.order_feed(spark, base), keep=("landed_at",)).unionByName(queued)
    countries = silver.type_countries(feeds.country_feed(spark, base), keep=("landed_at",))
    prices = silver.type_prices(feeds.price_feed(spark, base), keep=("landed_at",))
    final = priced_lines(spark, base).select(F.to_date("invoice_ts").alias("sale_date"), "invoice_no", "price")
    return corrections.corrections(corrections.closed_items(rows, countries, prices), final)
