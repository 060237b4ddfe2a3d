"""The silver inputs every gold job starts from, built from a feed folder."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from orderlens.operators import gold, silver
from orderlens.session import use_utc
from orderlens.sources import feeds


@dataclass(frozen=True)
class Silver:
    """Merged order lines, one country name per id, and deduplicated prices."""

    lines: DataFrame
    names: DataFrame
    prices: DataFrame
    countries: DataFrame


def silver_inputs(spark: SparkSession, base: str) -> Silver:
    use_utc(spark)
    typed = silver.type_order_lines(feeds.order_feed(spark, base))
    lines = gold.merge_lines(typed, feeds.pending_queue(spark, base))
    countries = silver.load_countries(feeds.country_feed(spark, base))
    prices = silver.load_prices(feeds.price_feed(spark, base))
    return Silver(lines=lines, names=gold.country_names(countries), prices=prices, countries=countries)


def priced_lines(spark: SparkSession, base: str) -> DataFrame:
    """Every merged line whose country is known and which has that day's price."""
    s = silver_inputs(spark, base)
    return gold.price_lines(gold.enrich_geography(s.lines, s.names), s.prices)


def sales(spark: SparkSession, base: str) -> DataFrame:
    """Gold invoice totals for the whole period."""
    return gold.invoice_totals(priced_lines(spark, base))
