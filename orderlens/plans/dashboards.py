"""Refreshing all dashboard reports from gold tables stored once."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens import schemas
from orderlens.operators import anomalies as alerts
from orderlens.plans import anomalies, gold, reports
from orderlens.session import fresh_dir
from orderlens.sources import sinks

SALES_REPORTS = {
    "top_buyers_global": reports.top_buyers_global,
    "top_buyers_by_country": reports.top_buyers_by_country,
    "top_buyers_by_region": reports.top_buyers_by_region,
    "multi_country_buyers": reports.multi_country_buyers,
    "multi_region_buyers": reports.multi_region_buyers,
    "spend_by_country": reports.spend_by_country,
    "country_spend_rank": reports.country_spend_rank,
    "region_spend_share": reports.region_spend_share,
    "orders_per_customer": reports.orders_per_customer,
    "items_per_order": reports.items_per_order,
    "price_trend": reports.price_trend,
    "price_change_pct": reports.price_change_pct,
    "activity_by_hour": reports.activity_by_hour,
    "activity_by_date": reports.activity_by_date,
    "customer_lifetime_spend": reports.customer_lifetime_spend,
    "customer_daily_spend": reports.customer_daily_spend,
    "customer_articles": reports.customer_articles,
    "customer_invoice_history": reports.customer_invoice_history,
}
ANOMALY_REPORTS = {
    "unusual_orders": alerts.unusual_orders,
    "unusual_orders_by_customer": lambda found: alerts.unusual_orders_by(found, "customer_id"),
    "unusual_orders_by_product": lambda found: alerts.unusual_orders_by(found, "stock_code"),
}
REPORTS_FOLDER = "reports"


def store_gold(spark: SparkSession, base: str, gold_dir: str) -> None:
    """Stores sales, sale items, prices and anomalies of a feed folder; storing again changes nothing."""
    gold.build_sales(spark, base, gold_dir)
    anomalies.detect_anomalies(spark, base, gold_dir)


def refresh_reports(spark: SparkSession, gold_dir: str) -> dict[str, DataFrame]:
    """Answers every report from stored gold and replaces its table under ``gold_dir``."""
    found = sinks.read_parquet(spark, f"{gold_dir}/{anomalies.ANOMALIES_TABLE}", schemas.ANOMALY)
    answers = {name: report(spark, "", gold_dir=gold_dir) for name, report in SALES_REPORTS.items()}
    answers |= {name: report(found) for name, report in ANOMALY_REPORTS.items()}
    stored = {}
    for name, answer in answers.items():
        path = f"{gold_dir}/{REPORTS_FOLDER}/{name}"
        answer.write.mode("overwrite").parquet(path)
        stored[name] = sinks.read_parquet(spark, path, answer.schema)
    return stored


def _summary(name: str, table: DataFrame) -> DataFrame:
    spent = F.sum("total_spent") if "total_spent" in table.columns else F.lit(None)
    return table.agg(F.count(F.lit(1)).alias("n_rows"), spent.cast("decimal(38,5)").alias("total_spent")).select(
        F.lit(name).alias("report"), "n_rows", "total_spent"
    )


def refresh_dashboards(spark: SparkSession, base: str, gold_dir: str | None = None) -> DataFrame:
    """Stores gold once, refreshes all reports from it and tells each one's rows and total."""
    gold_dir = gold_dir or fresh_dir(spark, "gold")
    store_gold(spark, base, gold_dir)
    summaries = [_summary(name, table) for name, table in refresh_reports(spark, gold_dir).items()]
    every = summaries[0]
    for summary in summaries[1:]:
        every = every.unionByName(summary)
    return every
