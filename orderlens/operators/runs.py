"""Replaying a schedule of four-hourly runs in one pass.

Run r (r = 1..R) happens at ``first_as_of + (r - 1) * hours``. It takes the
order lines of its window [as_of - hours, as_of) as loaded from files landed by
then, plus the retry queue, and queues again the lines whose country is not
known yet. Countries only ever get added, so every line has:

* an entry run ``e``: the run whose window holds it (0 for the starting queue);
  a line is in a window's run only if the row the load keeps for its key,
  among rows landed by that run, is that row -- the row must have landed by
  then and no better row of its key may have landed by then;
* a release run ``k``: the first run at which its country id has landed
  (R + 1 when it never does).

The line waits in the queue after runs e .. k-1. Lines are aggregated per
(e, k) pair -- at most (R + 1)^2 groups whatever the data size -- and only
those groups are expanded over the runs they span, so the whole schedule is a
handful of aggregations instead of R dependent jobs. Only a key of the starting
queue can enter again while it waits; such pairs are merged first.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orderlens import schemas
from orderlens.functions import country_id_of, parse_int
from orderlens.functions.timing import as_utc
from orderlens.operators.silver import dedup_order_lines
from orderlens.sources.sinks import null_safe_condition


def run_count(first_as_of: dt.datetime, last_as_of: dt.datetime, hours: int) -> int:
    return int((as_utc(last_as_of) - as_utc(first_as_of)).total_seconds() // (hours * 3600)) + 1


def _epoch(value: dt.datetime) -> int:
    return int(as_utc(value).replace(tzinfo=dt.timezone.utc).timestamp())


def _run_landed(col: str, first: int, step: int) -> F.Column:
    """The first run whose as_of is at or after the time in ``col``."""
    return F.greatest(F.lit(1), F.ceil((F.unix_seconds(col) - F.lit(first)) / step).cast("int") + 1)


def _run_of_window(col: str, first: int, step: int) -> F.Column:
    """The run whose window [as_of - step, as_of) holds the time in ``col``."""
    return (F.floor((F.unix_seconds(col) - F.lit(first)) / step).cast("int") + 2)


def _merge_keys(entering: DataFrame, starting: DataFrame) -> DataFrame:
    """Lines as ``_e``, ``_k`` and ``invoice_ts``, where a key enters while the starting queue holds it as one line.

    The first of the two by the load's preference stays: the entering line then
    never enters, or it takes the place of the queued one (``_replaced``), which
    waits no longer and isn't released.
    """
    order = [f for c in schemas.ORDER_LINE_PREFERENCE for f in (F.col(c).isNull().alias(f"no_{c}"), F.col(c))]
    about = F.struct("_e", "_k", "invoice_ts", F.struct(*order).alias("order")).alias("line")
    new, old = (d.select(*schemas.ORDER_LINE_KEY, about) for d in (entering, starting))
    new, old = new.withColumnRenamed("line", "new"), old.withColumnRenamed("line", "old")
    both = new.join(old, null_safe_condition(new, old, schemas.ORDER_LINE_KEY), "full_outer").select("new", "old")
    meet = F.coalesce(F.col("old._k") >= F.col("new._e"), F.lit(False))
    stays = meet & (F.col("old.order") <= F.col("new.order"))
    replaced = meet & ~stays
    line = lambda side, k, gone: F.struct(F.col(f"{side}._e").alias("_e"), k.alias("_k"), F.col(f"{side}.invoice_ts").alias("invoice_ts"), gone.alias("_replaced"))
    kept = F.array(
        F.when(F.col("new").isNotNull() & ~stays, line("new", F.col("new._k"), F.lit(False))),
        F.when(F.col("old").isNotNull(), line("old", F.when(replaced, F.col("new._e")).otherwise(F.col("old._k")), replaced)),
    )
    return both.select(F.explode(F.array_compact(kept)).alias("line")).select("line.*")


def queue_by_run(
    spark: SparkSession,
    typed_rows: DataFrame,
    pending: DataFrame,
    raw_countries: DataFrame,
    first_as_of: dt.datetime,
    last_as_of: dt.datetime,
    hours: int = 4,
) -> DataFrame:
    """One row per run: lines considered, queue lines released, lines queued and the oldest queued time.

    ``typed_rows`` are typed order rows with ``landed_at`` (not deduplicated);
    ``pending`` is the starting queue; ``raw_countries`` the country feed with
    ``landed_at``.
    """
    step = hours * 3600
    first = _epoch(first_as_of)
    runs = run_count(first_as_of, last_as_of, hours)
    never = runs + 1

    # Rows in a run's window, in the order the load prefers them; a row enters
    # only if it landed by its run and no better row of its key had.
    order = [F.col(c).asc_nulls_last() for c in schemas.ORDER_LINE_PREFERENCE] + [F.col("landed_at").asc()]
    rows = typed_rows.withColumns(
        {"_w": _run_of_window("invoice_ts", first, step), "_landed": _run_landed("landed_at", first, step)}
    )
    better = Window.partitionBy(*schemas.ORDER_LINE_KEY).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    entering = (
        rows.withColumn("_better_landed", F.min("_landed").over(better))
        .where(
            F.col("_w").between(1, runs)
            & (F.col("_landed") <= F.col("_w"))
            & (F.col("_better_landed").isNull() | (F.col("_better_landed") > F.col("_w")))
        )
        .select(*schemas.columns(schemas.ORDER_LINE), F.col("_w").alias("_e"))
    )
    arrivals = (
        raw_countries.select(parse_int("country_id").alias("country_id"), "landed_at")
        .where(F.col("country_id").isNotNull())
        .groupBy("country_id")
        .agg(F.min("landed_at").alias("_arrived"))
        .select("country_id", _run_landed("_arrived", first, step).alias("_k"))
    )

    def place(lines: DataFrame) -> DataFrame:
        """Adds the release run. A line known when it enters never waits: its release run is its entry run."""
        known = lines.withColumn("country_id", country_id_of("location")).join(arrivals, "country_id", "left")
        return known.withColumn("_k", F.greatest(F.coalesce("_k", F.lit(never)), "_e"))

    starting = dedup_order_lines(pending.select(*schemas.columns(schemas.ORDER_LINE))).withColumn("_e", F.lit(0))
    placed = _merge_keys(place(entering), place(starting))
    groups = placed.groupBy("_e", "_k", "_replaced").agg(
        F.count(F.lit(1)).alias("_n"), F.min("invoice_ts").alias("_oldest")
    )

    waiting = groups.where(F.col("_k") > F.col("_e")).select(
        F.explode(F.sequence(F.greatest("_e", F.lit(0)), F.least(F.col("_k") - 1, F.lit(runs)))).alias("run"),
        "_n",
        "_oldest",
    )
    queued = waiting.groupBy("run").agg(F.sum("_n").alias("n_queued"), F.min("_oldest").alias("oldest_ts"))
    released = (
        groups.where((F.col("_k") > F.col("_e")) & (F.col("_k") <= runs) & ~F.col("_replaced"))
        .groupBy(F.col("_k").alias("run"))
        .agg(F.sum("_n").alias("n_released"))
    )
    entered = groups.where(F.col("_e") >= 1).groupBy(F.col("_e").alias("run")).agg(F.sum("_n").alias("n_entered"))
    replaced = groups.where("_replaced").groupBy(F.col("_k").alias("run")).agg(F.sum("_n").alias("n_replaced"))

    schedule = spark.range(0, runs + 1).select(F.col("id").cast("int").alias("run"))
    per_run = (
        schedule.join(queued, "run", "left")
        .join(released, "run", "left")
        .join(entered, "run", "left")
        .join(replaced, "run", "left")
        .na.fill(0, ["n_queued", "n_released", "n_entered", "n_replaced"])
    )
    carried = F.lag("n_queued").over(Window.orderBy("run"))
    return (
        per_run.withColumn("n_in", F.col("n_entered") + carried - F.col("n_replaced"))
        .where(F.col("run") >= 1)
        .select(
            F.timestamp_seconds(F.lit(first) + (F.col("run") - 1) * step).alias("as_of"),
            F.col("n_in").cast("bigint").alias("n_in"),
            F.col("n_released").cast("bigint").alias("n_released"),
            F.col("n_queued").cast("bigint").alias("n_queued"),
            F.when(F.col("n_queued") > 0, F.col("oldest_ts")).alias("oldest_ts"),
        )
    )
