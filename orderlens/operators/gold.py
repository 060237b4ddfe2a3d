"""Silver to gold: locate, price and total order lines; park what cannot be placed.

The order lines of a run are merged with the retry queue, one line per
(invoice_no, stock_code). A line whose country id is stored is *known*; it is
*priced* when its product has a price row for the UTC day of its invoice time
(no earlier price is carried forward). Priced lines are the gold sale items and
sum into invoice totals; known lines without a price are reported as unpriced;
lines whose country is not known are parked in the retry queue. Priced lines
carry their header (customer, country, region, time) through the price join, so
totals never join items back to lines.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from orderlens import schemas
from orderlens.functions import country_id_of, line_amount, region_of
from orderlens.operators.silver import dedup_order_lines

LINE_COLUMNS = schemas.columns(schemas.ORDER_LINE)
HEADER = list(schemas.SALE_KEY)

PRICED = "priced"
UNPRICED = "unpriced"
PENDING = "pending"


def merge_lines(lines: DataFrame, pending: DataFrame) -> DataFrame:
    """Order lines plus parked lines, one per key, the first by time, quantity,
    customer and location. ``lines`` may be raw typed rows: the one deduplication
    here covers both, since the first of a union is the first of the firsts."""
    return dedup_order_lines(lines.select(*LINE_COLUMNS).unionByName(pending.select(*LINE_COLUMNS)))


def country_names(countries: DataFrame) -> DataFrame:
    """One name per country id, the smallest stored (renamed ids keep one name)."""
    return countries.groupBy("country_id").agg(F.min("country_name").alias("country"))


def locate(lines: DataFrame) -> DataFrame:
    return lines.withColumns({"country_id": country_id_of("location"), "region": region_of("location")})


def enrich_geography(lines: DataFrame, names: DataFrame) -> DataFrame:
    """Known lines with country_id, country and region; unknown ones drop out."""
    return (
        locate(lines)
        .join(names, "country_id")
        .select(*LINE_COLUMNS, "country_id", "country", "region")
    )


def park_unmatched(lines: DataFrame, names: DataFrame) -> DataFrame:
    """Lines whose country id is missing, unreadable or not stored: the next retry queue."""
    ids = names.select("country_id")
    return (
        lines.withColumn("country_id", country_id_of("location"))
        .join(ids, "country_id", "left_anti")
        .select(*LINE_COLUMNS)
    )


def _price_side(prices: DataFrame) -> DataFrame:
    return prices.select("stock_code", "price_date", "product_name", "unit_price")


def _with_price_date(lines: DataFrame) -> DataFrame:
    return lines.withColumn("price_date", F.to_date("invoice_ts"))


def price_lines(enriched: DataFrame, prices: DataFrame) -> DataFrame:
    """Known lines with that day's price row: product_name, unit_price and the line amount.

    The price list grows with the catalogue, so the join strategy is left to
    the planner; AQE broadcasts it when small and splits the hot product's skewed
    partitions otherwise.
    """
    return (
        _with_price_date(enriched)
        .join(_price_side(prices), ["stock_code", "price_date"])
        .withColumn("price", line_amount("quantity", "unit_price"))
    )


def unpriced_lines(enriched: DataFrame, prices: DataFrame) -> DataFrame:
    """Known lines without a price row for their product and day (NULL times included)."""
    keys = prices.select("stock_code", "price_date")
    return (
        _with_price_date(enriched)
        .join(keys, ["stock_code", "price_date"], "left_anti")
        .select(*LINE_COLUMNS, "country", "region")
    )


def invoice_totals(priced: DataFrame) -> DataFrame:
    """One row per distinct header; NULL amounts skipped, all-NULL totals NULL."""
    return priced.groupBy(*HEADER).agg(
        F.sum("price").cast(DecimalType(31, 5)).alias("total_price")
    )


def invoice_totals_fanout(priced: DataFrame, enriched: DataFrame) -> DataFrame:
    """Fan-out totals, where each priced item counts once per known line of its invoice
    (what joining items back to lines on the invoice number alone gives).

    Each header group receives (its known lines) x (its invoice's priced amount),
    computed from two aggregates instead of pairing lines within an invoice.
    """
    per_invoice = (
        priced.where(F.col("invoice_no").isNotNull())
        .groupBy("invoice_no")
        .agg(F.sum("price").alias("invoice_amount"))
    )
    groups = enriched.groupBy(*HEADER).agg(F.count(F.lit(1)).alias("n_known"))
    return groups.join(per_invoice, "invoice_no").select(
        *HEADER,
        (F.col("invoice_amount") * F.col("n_known").cast(DecimalType(20, 0)))
        .cast(DecimalType(31, 5))
        .alias("total_price"),
    )


def classify_lines(lines: DataFrame, names: DataFrame, prices: DataFrame) -> DataFrame:
    """Every line with country, region, status (priced, unpriced, pending) and amount."""
    located = locate(lines).join(
        names.withColumn("_known", F.lit(True)), "country_id", "left"
    )
    priced = _with_price_date(located).join(
        _price_side(prices).withColumn("_has_price", F.lit(True)), ["stock_code", "price_date"], "left"
    )
    known = F.col("_known").isNotNull()
    status = (
        F.when(~known, F.lit(PENDING))
        .when(F.col("_has_price").isNotNull(), F.lit(PRICED))
        .otherwise(F.lit(UNPRICED))
    )
    return priced.select(
        *LINE_COLUMNS,
        F.col("country_id"),
        F.when(known, F.col("country")).alias("country"),
        F.when(known, F.col("region")).alias("region"),
        status.alias("status"),
        F.col("product_name"),
        F.col("unit_price"),
        F.when(F.col("_has_price").isNotNull() & known, line_amount("quantity", "unit_price")).alias("price"),
    )


def replay_pending(pending: DataFrame, names: DataFrame, prices: DataFrame) -> DataFrame:
    """Every parked line retried: priced at its original invoice day, unpriced, or still pending."""
    return classify_lines(pending, names, prices).select(*LINE_COLUMNS, "status", "price")
