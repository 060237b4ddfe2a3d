"""Scheduled analysis runs: one four-hour window at a time, with the retry queue carried.

``build_gold_window`` is one run at an explicit ``as_of``: it loads the order
files landed by then into silver, takes the window's lines of these files plus
the retry queue, prices them with the countries and prices landed by then,
scores the batch against the history published before it, then publishes
gold (each key once), replaces the queue from a new snapshot and hands the
digest to a mail sender. Rerunning the same ``as_of`` changes no table.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens import schemas
from orderlens.functions.timing import as_utc, ts_literal, window_bounds
from orderlens.operators import anomalies, gold, runs, scoring, silver
from orderlens.plans.gold import SALE_ITEMS_TABLE, GoldRun, previous_queue, publish_gold
from orderlens.plans.inputs import Silver
from orderlens.plans.silver import DEFAULT_AS_OF, store_order_lines
from orderlens.session import fresh_dir, materialize, use_utc
from orderlens.sources import feeds, sinks

# The schedule replayed by ``pending_queue_by_run``: every four hours over the order period.
FIRST_RUN = "2026-03-01 04:00:00"
LAST_RUN = "2026-03-31 00:00:00"


@dataclass(frozen=True)
class WindowRun:
    sales: DataFrame
    gold: GoldRun
    anomalies: DataFrame
    n_alerted: int


def _queue(spark: SparkSession, base: str, warehouse: str, run_id: str) -> DataFrame:
    """The retry queue the previous run left (its snapshot), or the folder's queue before the first run."""
    previous = previous_queue(spark, warehouse, run_id)
    return previous if previous is not None else feeds.pending_queue(spark, base)


def _history(spark: SparkSession, base: str, warehouse: str, run_id: str) -> DataFrame:
    """Sale items published before this run: the folder's history plus the gold items of earlier runs."""
    past = feeds.sale_item_history(spark, base)
    path = f"{warehouse}/{SALE_ITEMS_TABLE}"
    if sinks.path_exists(spark, path):
        earlier = sinks.read_parquet(spark, path).where(F.col("run_id") < run_id)
        past = past.unionByName(earlier.select(*schemas.columns(schemas.SALE_ITEM)))
    return past


def run_window(spark: SparkSession, base: str, as_of: dt.datetime | str, warehouse: str,
               send: Callable[[str, str], None] | None = None) -> WindowRun:
    use_utc(spark)
    as_of = as_utc(as_of)
    start, end = window_bounds(as_of)
    landed = silver.landed_by(feeds.order_feed(spark, base), as_of)
    # What had arrived by the run's time decides, not what silver holds by now, so a repeated run sees the same lines.
    arrived = materialize(spark, silver.load_order_lines(landed), "arrived-lines")
    store_order_lines(spark, arrived, warehouse)
    ts = F.col("invoice_ts")
    window_lines = arrived.where((ts >= ts_literal(start)) & (ts < ts_literal(end))).select(*gold.LINE_COLUMNS)
    run_id = as_of.strftime("%Y%m%dT%H%M%S")
    lines = materialize(spark, gold.merge_lines(window_lines, _queue(spark, base, warehouse, run_id)), "run-lines")
    countries = silver.load_countries(silver.landed_by(feeds.country_feed(spark, base), as_of))
    prices = silver.load_prices(silver.landed_by(feeds.price_feed(spark, base), as_of))
    s = Silver(lines=lines, names=gold.country_names(countries), prices=prices, countries=countries)

    priced = gold.price_lines(gold.enrich_geography(s.lines, s.names), s.prices)
    batch = materialize(spark, priced.select(*scoring.BATCH_COLUMNS), "scoring-batch")
    history = _history(spark, base, warehouse, run_id)
    flagged = materialize(spark, scoring.flag_anomalies(scoring.score_lines(batch, history)), "flagged")
    stored_anomalies = sinks.append_new_keys(
        spark, flagged, f"{warehouse}/sale_anomalies", schemas.SALE_ITEM_KEY
    )
    published = publish_gold(spark, s, warehouse, run_id=run_id)
    alerted = anomalies.send_digest(anomalies.anomaly_digest(flagged), send) if send else 0
    return WindowRun(
        sales=gold.invoice_totals(priced), gold=published, anomalies=stored_anomalies, n_alerted=alerted
    )


def build_gold_window(spark: SparkSession, base: str, as_of: dt.datetime | str = DEFAULT_AS_OF,
                      warehouse: str | None = None, send: Callable[[str, str], None] | None = None) -> DataFrame:
    """Invoice totals of one scheduled run's window, retrying parked lines; ``send`` gets the alert, if any."""
    return run_window(spark, base, as_of, warehouse or fresh_dir(spark, "warehouse"), send).sales


def pending_queue_by_run(spark: SparkSession, base: str, first_as_of: str = FIRST_RUN,
                         last_as_of: str = LAST_RUN, hours: int = 4) -> DataFrame:
    """The retry queue after each run of the four-hourly schedule."""
    use_utc(spark)
    typed = silver.type_order_lines(feeds.order_feed(spark, base), keep=("landed_at",))
    return runs.queue_by_run(
        spark, typed, feeds.pending_queue(spark, base), feeds.country_feed(spark, base),
        as_utc(first_as_of), as_utc(last_as_of), hours,
    )
