"""Gold jobs: price and total the order lines of a feed folder, carry the retry queue.

``publish_gold`` is the analysis run over silver: it appends gold sale items and
the dated price list (each key once), totals the invoices of the days touched,
writes the next retry queue as a new snapshot folder and then replaces the
queue table from it, and returns the unpriced lines so that counts reconcile.
The query functions below return one of its outputs each.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens import schemas
from orderlens.operators import gold
from orderlens.plans.inputs import Silver, silver_inputs
from orderlens.session import fresh_dir, materialize, use_utc
from orderlens.sources import feeds, sinks

SALE_ITEMS_TABLE = "sale_items"
SALES_TABLE = "sales"
PRODUCTS_TABLE = "products"
QUEUE_TABLE = "pending_queue"
QUEUE_SNAPSHOTS = "pending_queue_snapshots"
# Partition column of the gold item and sales tables: the UTC invoice day.
DAY = "invoice_day"


@dataclass(frozen=True)
class GoldRun:
    sales: DataFrame
    sale_items: DataFrame
    products: DataFrame
    queue: DataFrame
    unpriced: DataFrame
    queue_snapshot: str


def publish_price_history(spark: SparkSession, prices: DataFrame, gold_dir: str) -> DataFrame:
    """Appends dated prices not published yet to the gold products table."""
    dated = prices.where(F.col("price_date").isNotNull()).select(*schemas.columns(schemas.PRICE))
    stored = sinks.append_new_keys(
        spark, dated, f"{gold_dir}/{PRODUCTS_TABLE}", schemas.PRICE_KEY, partition_by="price_date"
    )
    return stored.select(*schemas.columns(schemas.PRICE))


def snapshot_path(gold_dir: str, run_id: str) -> str:
    return f"{gold_dir}/{QUEUE_SNAPSHOTS}/run={run_id}"


def previous_queue(spark: SparkSession, gold_dir: str, run_id: str) -> DataFrame | None:
    """The queue snapshot of the latest run before ``run_id`` (ids sort in run order), if any.

    A rerun of a run reads the same snapshot as the first attempt, whatever the
    queue table holds by then, so it computes the same queue again.
    """
    earlier = [f for f in sinks.list_folders(spark, f"{gold_dir}/{QUEUE_SNAPSHOTS}") if f < f"run={run_id}"]
    if not earlier:
        return None
    return sinks.read_parquet(spark, f"{gold_dir}/{QUEUE_SNAPSHOTS}/{earlier[-1]}", schemas.ORDER_LINE)


def replace_queue(spark: SparkSession, parked: DataFrame, gold_dir: str, run_id: str | None = None) -> tuple[DataFrame, str]:
    """Writes the parked lines as this run's snapshot, then replaces the queue table from it.

    A run that is repeated after a later one leaves the later one's queue in place.
    """
    snapshot = snapshot_path(gold_dir, run_id or uuid.uuid4().hex)
    sinks.write_snapshot(parked.select(*gold.LINE_COLUMNS), snapshot)
    newer = run_id and any(f > f"run={run_id}" for f in sinks.list_folders(spark, f"{gold_dir}/{QUEUE_SNAPSHOTS}"))
    if newer:
        return sinks.read_parquet(spark, f"{gold_dir}/{QUEUE_TABLE}", schemas.ORDER_LINE), snapshot
    queue = sinks.replace_from_snapshot(spark, snapshot, f"{gold_dir}/{QUEUE_TABLE}", schemas.ORDER_LINE)
    return queue, snapshot


def store_items(spark: SparkSession, priced: DataFrame, gold_dir: str, run_id: str = "") -> DataFrame:
    """Appends priced lines to the gold sale items, each key once; returns all stored items.

    Items carry their invoice's header and the run that stored them, so totals
    and each run's history can be worked out from the table alone.
    """
    columns = dict.fromkeys([*schemas.columns(schemas.SALE_ITEM), *gold.HEADER])
    rows = priced.select(*columns).withColumns({"run_id": F.lit(run_id), DAY: F.to_date("invoice_ts")})
    return sinks.append_new_keys(spark, rows, f"{gold_dir}/{SALE_ITEMS_TABLE}", schemas.SALE_ITEM_KEY, partition_by=DAY)


def refresh_sales(spark: SparkSession, items: DataFrame, priced: DataFrame, gold_dir: str) -> DataFrame:
    """Totals the stored items of the days that ``priced`` touches anew; returns all stored sales.

    So an invoice that gains a line later has the sum of all its items.
    """
    days = priced.select(F.to_date("invoice_ts").alias(DAY)).distinct()
    totals = gold.invoice_totals(items.join(days, DAY, "left_semi")).withColumn(DAY, F.to_date("invoice_ts"))
    sinks.overwrite_partitions(totals, f"{gold_dir}/{SALES_TABLE}", DAY)
    return sinks.read_parquet(spark, f"{gold_dir}/{SALES_TABLE}", totals.schema).select(*schemas.columns(schemas.SALE))


def publish_gold(spark: SparkSession, s: Silver, gold_dir: str, run_id: str | None = None) -> GoldRun:
    """Silver to gold for the lines in ``s``; a rerun changes nothing."""
    lines = materialize(spark, s.lines, "merged-lines")
    enriched = gold.enrich_geography(lines, s.names)
    priced = materialize(spark, gold.price_lines(enriched, s.prices), "priced-lines")
    items = store_items(spark, priced, gold_dir, run_id or "")
    sales = refresh_sales(spark, items, priced, gold_dir)
    products = publish_price_history(spark, s.prices, gold_dir)
    queue, snapshot = replace_queue(spark, gold.park_unmatched(lines, s.names), gold_dir, run_id)
    return GoldRun(
        sales=sales,
        sale_items=items.select(*schemas.columns(schemas.SALE_ITEM)),
        products=products,
        queue=queue,
        unpriced=gold.unpriced_lines(enriched, s.prices),
        queue_snapshot=snapshot,
    )


def build_sales(spark: SparkSession, base: str, gold_dir: str | None = None) -> DataFrame:
    """Invoice totals of every priced line of the period, after publishing gold."""
    run = publish_gold(spark, silver_inputs(spark, base), gold_dir or fresh_dir(spark, "gold"))
    return run.sales


def build_sale_items(spark: SparkSession, base: str, gold_dir: str | None = None) -> DataFrame:
    """Every known line priced at its day's price, appended to gold sale items."""
    s = silver_inputs(spark, base)
    priced = gold.price_lines(gold.enrich_geography(s.lines, s.names), s.prices)
    items = store_items(spark, priced, gold_dir or fresh_dir(spark, "gold"))
    return items.select(*schemas.columns(schemas.SALE_ITEM))


def enrich_geography(spark: SparkSession, base: str) -> DataFrame:
    s = silver_inputs(spark, base)
    return gold.enrich_geography(s.lines, s.names)


def park_unmatched(spark: SparkSession, base: str, gold_dir: str | None = None) -> DataFrame:
    """This run's parked lines, written as a new queue snapshot; the queue table stays as it is."""
    s = silver_inputs(spark, base)
    snapshot = snapshot_path(gold_dir or fresh_dir(spark, "gold"), uuid.uuid4().hex)
    sinks.write_snapshot(gold.park_unmatched(s.lines, s.names).select(*gold.LINE_COLUMNS), snapshot)
    return sinks.read_parquet(spark, snapshot, schemas.ORDER_LINE)


def replace_pending_queue(spark: SparkSession, base: str, gold_dir: str | None = None) -> DataFrame:
    """The queue table after replacing it with this run's parked lines."""
    s = silver_inputs(spark, base)
    queue, _ = replace_queue(spark, gold.park_unmatched(s.lines, s.names), gold_dir or fresh_dir(spark, "gold"))
    return queue


def unpriced_lines(spark: SparkSession, base: str) -> DataFrame:
    s = silver_inputs(spark, base)
    return gold.unpriced_lines(gold.enrich_geography(s.lines, s.names), s.prices)


def replay_pending(spark: SparkSession, base: str, gold_dir: str | None = None) -> DataFrame:
    """Each parked line retried against all countries and prices now known; the rest is the new queue."""
    s = silver_inputs(spark, base)
    replayed = materialize(spark, gold.replay_pending(feeds.pending_queue(spark, base), s.names, s.prices), "replayed")
    replace_queue(spark, replayed.where(F.col("status") == gold.PENDING), gold_dir or fresh_dir(spark, "gold"))
    return replayed


def invoice_totals_fanout(spark: SparkSession, base: str) -> DataFrame:
    s = silver_inputs(spark, base)
    enriched = gold.enrich_geography(s.lines, s.names)
    return gold.invoice_totals_fanout(gold.price_lines(enriched, s.prices), enriched)


def publish_price_history_job(spark: SparkSession, base: str, gold_dir: str | None = None) -> DataFrame:
    """The dated price list published to gold products, each (product, day) once."""
    use_utc(spark)
    s = silver_inputs(spark, base)
    return publish_price_history(spark, s.prices, gold_dir or fresh_dir(spark, "gold"))


def line_reconciliation(spark: SparkSession, base: str) -> DataFrame:
    """Per invoice day: lines priced, unpriced and parked, and items against sales totals."""
    s = silver_inputs(spark, base)
    classified = gold.classify_lines(s.lines, s.names, s.prices).withColumn(
        "invoice_date", F.to_date("invoice_ts")
    )
    per_day = classified.groupBy("invoice_date").agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.count_if(F.col("status") == gold.PRICED).alias("n_priced"),
        F.count_if(F.col("status") == gold.UNPRICED).alias("n_unpriced"),
        F.count_if(F.col("status") == gold.PENDING).alias("n_parked"),
        F.sum(F.when(F.col("status") == gold.PRICED, F.col("price"))).cast("decimal(31,5)").alias("items_amount"),
    )
    priced = classified.where(F.col("status") == gold.PRICED).select(*gold.HEADER, "price")
    sales_per_day = (
        gold.invoice_totals(priced)
        .groupBy(F.to_date("invoice_ts").alias("sales_date"))
        .agg(F.sum("total_price").cast("decimal(31,5)").alias("sales_amount"))
    )
    return per_day.join(
        sales_per_day, per_day["invoice_date"].eqNullSafe(sales_per_day["sales_date"]), "left"
    ).select("invoice_date", "n_lines", "n_priced", "n_unpriced", "n_parked", "items_amount", "sales_amount")
