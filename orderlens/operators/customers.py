"""Scoring customers by how recently, how often and how much they bought."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from orderlens.operators.ordering import rows_below

#: Scores run from 1 to this, the best.
LEVELS = 5


def customer_totals(sales: DataFrame) -> DataFrame:
    """Per customer: days since their latest invoice, distinct invoices and total spent."""
    latest = sales.agg(F.max(F.to_date("invoice_ts"))).scalar()
    return sales.where(F.col("customer_id").isNotNull()).groupBy("customer_id").agg(
        F.datediff(latest, F.max(F.to_date("invoice_ts"))).alias("recency_days"),
        F.count_distinct("invoice_no").alias("n_invoices"),
        F.coalesce(F.sum("total_price"), F.lit(0)).cast(DecimalType(38, 5)).alias("total_spent"),
    )


def customer_segments(customers: DataFrame) -> DataFrame:
    """Adds the three scores: each tells how large a part of all customers does strictly worse.

    ``customers`` is read several times; write an expensive input once first.
    """
    scored = customers.withColumn("_recent", -F.col("recency_days"))
    everyone = customers.agg(F.count(F.lit(1))).scalar()
    for measure, score in (("_recent", "recency_score"), ("n_invoices", "frequency_score"), ("total_spent", "spend_score")):
        worse = rows_below(scored, measure)
        level = (F.lit(1) + F.floor(LEVELS * F.col("below") / everyone)).cast("int")
        scored = scored.join(worse, measure, "left").withColumn(score, level).drop("below")
    return scored.select(*customers.columns, "recency_score", "frequency_score", "spend_score")
