"""Corrections of days that were closed before all their files had arrived.

A day closes at a fixed hour of the next day. What it had then follows from when
rows landed: a line counts if its row had landed and no better row of its key had,
its country had, and its price is the best of those landed by then. So all days
are worked out in one pass, however many there are.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from orderlens import schemas
from orderlens.functions import country_id_of, line_amount
from orderlens.operators.silver import dedup_prices

CLOSING_HOURS = 28
TOTAL = DecimalType(38, 5)


def closing_time(day: str) -> Column:
    """The moment when a day closes, counted in hours from its start."""
    return F.col(day).cast("timestamp") + F.expr(f"INTERVAL {CLOSING_HOURS} HOURS")


def closed_items(rows: DataFrame, countries: DataFrame, prices: DataFrame) -> DataFrame:
    """``sale_date``, ``invoice_no`` and ``price`` of the lines that each day had when it closed.

    All inputs are typed but not deduplicated and have ``landed_at``, which is
    NULL for lines that were there before any file.
    """
    order = [F.col(c).asc_nulls_last() for c in schemas.ORDER_LINE_PREFERENCE] + [F.col("landed_at").asc_nulls_first()]
    better = Window.partitionBy(*schemas.ORDER_LINE_KEY).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    start = F.coalesce("landed_at", F.lit("1970-01-01").cast("timestamp"))
    dated = rows.withColumn("landed_at", start).withColumns({"sale_date": F.to_date("invoice_ts"), "better": F.min("landed_at").over(better)})
    closes = closing_time("sale_date")
    kept = dated.where((F.col("landed_at") < closes) & (F.col("better").isNull() | (F.col("better") >= closes)))

    known = countries.groupBy("country_id").agg(F.min("landed_at").alias("known_at"))
    placed = kept.withColumn("country_id", country_id_of("location")).join(known, "country_id").where(F.col("known_at") < closes)
    in_time = dedup_prices(prices.where(F.col("landed_at") < closing_time("price_date")).drop("landed_at"))
    priced = placed.join(in_time.withColumnRenamed("price_date", "sale_date"), ["stock_code", "sale_date"])
    return priced.select("sale_date", "invoice_no", line_amount("quantity", "unit_price").alias("price"))


def corrections(closed: DataFrame, final: DataFrame) -> DataFrame:
    """Each day's invoices whose total has changed since the day closed."""
    zero = F.lit(0).cast("decimal(21,5)")
    both = closed.select("sale_date", "invoice_no", F.col("price").alias("closed"), zero.alias("final")).unionByName(
        final.select("sale_date", "invoice_no", zero.alias("closed"), F.col("price").alias("final"))
    )
    totals = both.groupBy("sale_date", "invoice_no").agg(
        *[F.coalesce(F.sum(side), zero).cast(TOTAL).alias(f"{side}_total") for side in ("closed", "final")]
    )
    changed = totals.where("closed_total != final_total")
    return changed.withColumn("correction", (F.col("final_total") - F.col("closed_total")).cast(TOTAL))
