"""Revenue per four-hour window of invoice time, updated as priced lines stream in.

Late lines still count in their window, so no watermark drops them. Each
micro-batch (through ``foreachBatch``) writes its per-(window, invoice) partial
sums under its batch id, then recomputes only the windows it touched from all
partials of those windows and overwrites those windows' rows in the result.
Distinct invoices per window come out exact, the result does not depend on
arrival order or batch sizes, and a replayed batch overwrites its own partials.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import DecimalType

from orderlens.functions import window_start_of
from orderlens.functions.timing import RUN_HOURS
from orderlens.sources import sinks

PARTIALS = "window_partials"
RESULT = "window_revenue"
WINDOW = "window_start"


def window_partials(lines: DataFrame, hours: int = RUN_HOURS) -> DataFrame:
    """Per (window, invoice): lines and revenue of a batch of priced lines."""
    timed = lines.where(F.col("invoice_ts").isNotNull()).withColumn(WINDOW, window_start_of("invoice_ts", hours))
    return timed.groupBy(WINDOW, "invoice_no").agg(
        F.count(F.lit(1)).alias("n_lines"), F.sum("price").alias("revenue")
    )


def window_totals(partials: DataFrame, hours: int = RUN_HOURS) -> DataFrame:
    per_invoice = partials.groupBy(WINDOW, "invoice_no").agg(
        F.sum("n_lines").alias("n_lines"), F.sum("revenue").alias("revenue")
    )
    return per_invoice.groupBy(WINDOW).agg(
        F.count("invoice_no").alias("n_invoices"),
        F.sum("n_lines").cast("bigint").alias("n_lines"),
        F.sum("revenue").cast(DecimalType(38, 5)).alias("revenue"),
    ).select(
        WINDOW,
        (F.col(WINDOW) + F.make_dt_interval(hours=F.lit(hours))).alias("window_end"),
        "n_invoices",
        "n_lines",
        "revenue",
    )


def process_batch(spark: SparkSession, lines: DataFrame, batch_id: int, out: str, hours: int = RUN_HOURS) -> None:
    partials = window_partials(lines, hours).withColumn("batch_id", F.lit(batch_id)).persist()
    try:
        (partials.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("batch_id").parquet(f"{out}/{PARTIALS}"))
        windows = [r[0] for r in partials.select(WINDOW).distinct().collect()]
    finally:
        partials.unpersist()
    if not windows:
        return
    stored = sinks.read_parquet(spark, f"{out}/{PARTIALS}").where(F.col(WINDOW).isin(windows))
    totals = window_totals(stored, hours).withColumn("window_key", F.date_format(WINDOW, "yyyyMMddHH"))
    sinks.overwrite_partitions(totals, f"{out}/{RESULT}", "window_key")


def run_window_revenue(spark: SparkSession, priced_lines: DataFrame, out: str, checkpoint: str,
                       hours: int = RUN_HOURS, wait: bool = True) -> StreamingQuery:
    query = (
        priced_lines.writeStream.foreachBatch(lambda df, batch_id: process_batch(spark, df, batch_id, out, hours))
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    if wait:
        query.awaitTermination()
    return query


def read_window_revenue(spark: SparkSession, out: str) -> DataFrame:
    return sinks.read_parquet(spark, f"{out}/{RESULT}").select(
        WINDOW, "window_end", "n_invoices", "n_lines", "revenue"
    )
