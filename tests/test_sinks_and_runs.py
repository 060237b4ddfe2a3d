"""Reruns change nothing, the queue is replaced wholesale, and the schedule replay
matches a run-by-run replay."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from orderlens import schemas
from orderlens.plans import gold, runs, silver
from orderlens.sources import sinks

from helpers import TABLES, data_dir, duck_views, rows_of


def test_load_jobs_rerun_adds_nothing(spark, scratch_dir):
    base = data_dir("odd")
    first = silver.load_logs(spark, base, scratch_dir).count()
    again = silver.load_logs(spark, base, scratch_dir).count()
    assert first == again
    countries = silver.load_countries(spark, base, scratch_dir).count()
    assert silver.load_countries(spark, base, scratch_dir).count() == countries


def rows_scanned(df):
    """Rows that the scan of a plain filtered read hands on."""
    query = df._jdf.queryExecution()
    df._jdf.collectToPython()
    return query.executedPlan().collectLeaves().head().metrics().apply("numOutputRows").value()


def test_appending_a_small_batch_reads_only_files_in_its_range(spark, scratch_dir):
    keys = ["invoice_no", "stock_code"]
    path = f"{scratch_dir}/lines"

    def batch(first, rows):
        return spark.range(first, first + rows).selectExpr("cast(id AS string) AS invoice_no", "'A' AS stock_code").coalesce(1)

    for first in (100_000, 200_000, 300_000):
        sinks.append_new_keys(spark, batch(first, 5000), path, keys)
    small = batch(304_990, 20)
    assert rows_scanned(sinks.in_key_range(sinks.read_parquet(spark, path), small, keys)) == 5000
    assert sinks.append_new_keys(spark, small, path, keys).count() == 15_010
    # A batch without rows, and one whose keys are NULL.
    assert sinks.append_new_keys(spark, small.limit(0), path, keys).count() == 15_010
    unknown = small.limit(2).selectExpr("cast(NULL AS string) AS invoice_no", "stock_code")
    assert sinks.append_new_keys(spark, unknown.distinct(), path, keys).count() == 15_011
    assert sinks.append_new_keys(spark, unknown, path, keys).count() == 15_011


def test_gold_rerun_changes_no_table(spark, scratch_dir):
    base = data_dir("sf0.001")
    s = gold.silver_inputs(spark, base)
    one = gold.publish_gold(spark, s, scratch_dir)
    counts = [one.sales.count(), one.sale_items.count(), one.products.count(), one.queue.count()]
    two = gold.publish_gold(spark, s, scratch_dir)
    assert [two.sales.count(), two.sale_items.count(), two.products.count(), two.queue.count()] == counts


def test_queue_replaced_even_with_no_rows(spark, scratch_dir):
    full = spark.createDataFrame([("1", "A", 1, "c", "9-1", None)], schemas.ORDER_LINE)
    queue, _ = gold.replace_queue(spark, full, scratch_dir, run_id="a")
    assert queue.count() == 1
    queue, snapshot = gold.replace_queue(spark, full.limit(0), scratch_dir, run_id="b")
    assert queue.count() == 0 and queue.columns == schemas.columns(schemas.ORDER_LINE)
    assert sinks.read_parquet(spark, snapshot, schemas.ORDER_LINE).count() == 0


def test_catalog_tables(spark):
    sinks.ensure_table(spark, "silver_countries", schemas.COUNTRY)
    sinks.ensure_table(spark, "silver_countries", schemas.COUNTRY)
    rows = spark.createDataFrame([(7, "Alpha"), (8, None)], schemas.COUNTRY)
    sinks.append_table(spark, rows, "silver_countries", keys=list(schemas.COUNTRY_KEY))
    sinks.append_table(spark, rows, "silver_countries", keys=list(schemas.COUNTRY_KEY))
    assert spark.table("silver_countries").count() == 2
    sinks.replace_table(spark, rows.limit(0), "silver_countries")
    assert spark.table("silver_countries").count() == 0


def test_window_job_rerun_changes_nothing(spark, scratch_dir):
    base = data_dir("sf0.001")
    first = runs.run_window(spark, base, "2026-03-15 12:05:00", scratch_dir)
    counts = (first.gold.sales.count(), first.gold.sale_items.count(), first.anomalies.count())
    again = runs.run_window(spark, base, "2026-03-15 12:05:00", scratch_dir)
    assert (again.gold.sales.count(), again.gold.sale_items.count(), again.anomalies.count()) == counts


def stored_content(spark, folder):
    tables = ("sales", "sale_items", "products", "pending_queue", "order_lines", "sale_anomalies")
    return {t: rows_of(spark.read.parquet(f"{folder}/{t}").drop("product_description").collect()) for t in tables}


def test_repeating_an_older_run_changes_no_table(spark, scratch_dir):
    base = data_dir("sf0.001")
    sent = []
    for as_of in ("2026-03-15 12:05:00", "2026-03-20 12:05:00"):
        runs.build_gold_window(spark, base, as_of, scratch_dir, send=lambda subject, body: sent.append(subject))
    before = stored_content(spark, scratch_dir)
    runs.run_window(spark, base, "2026-03-15 12:05:00", scratch_dir)
    assert stored_content(spark, scratch_dir) == before
    assert set(sent) <= {"Sale quantity anomalies detected"}


def test_invoice_that_gains_a_line_has_the_sum_of_its_items(spark, scratch_dir):
    names = spark.createDataFrame([(7, "Alpha")], "country_id int, country string")
    day = dt.date(2026, 3, 2)
    prices = spark.createDataFrame([(p, p, "x", Decimal(n), day) for p, n in (("A", 10), ("B", 30))], schemas.PRICE)
    at = dt.datetime(2026, 3, 2, 9)
    first, second = ("1", "A", 2, "c", "7-1", at), ("1", "B", 1, "c", "7-1", at)
    for lines in ([first], [first, second], [second]):
        batch = gold.Silver(spark.createDataFrame(lines, schemas.ORDER_LINE), names, prices, None)
        run = gold.publish_gold(spark, batch, scratch_dir)
    assert [r.total_price for r in run.sales.collect()] == [Decimal("50.00000")]
    assert run.sale_items.count() == 2


def test_key_sent_again_with_another_day_is_stored_once(spark, scratch_dir):
    rows = [("1", "A", 2, "c", "7-1", dt.datetime(2026, 3, d, 9)) for d in (2, 3)]
    for row in rows:
        stored = silver.store_order_lines(spark, spark.createDataFrame([row], schemas.ORDER_LINE), scratch_dir)
    assert [r.invoice_ts.day for r in stored.collect()] == [2]


def replay_runs(base: str):
    """The schedule replayed run by run in DuckDB."""
    con = duck_views(base)
    con.execute("""CREATE TABLE typed AS SELECT invoice_no, stock_code,
      CASE WHEN regexp_full_match(trim(quantity), '[+-]?[0-9]+') THEN TRY_CAST(trim(quantity) AS INTEGER) END AS quantity,
      customer_id, country AS location, CAST(try_strptime(invoice_date, '%d/%m/%Y %H:%M') AS TIMESTAMP) AS invoice_ts,
      CAST(landed_at AS TIMESTAMP) AS landed_at FROM order_feed""")
    con.execute("""CREATE TABLE ctry AS SELECT CASE WHEN regexp_full_match(trim(country_id), '[+-]?[0-9]+')
      THEN TRY_CAST(trim(country_id) AS INTEGER) END AS country_id, CAST(landed_at AS TIMESTAMP) AS landed_at
      FROM country_feed""")
    con.execute("""CREATE TABLE q AS SELECT invoice_no, stock_code, quantity, customer_id, location,
      CAST(invoice_ts AS TIMESTAMP) AS invoice_ts FROM pending_queue""")
    order = "invoice_ts NULLS LAST, quantity NULLS LAST, customer_id NULLS LAST, location NULLS LAST"
    out, t = [], dt.datetime(2026, 3, 1, 4)
    while t <= dt.datetime(2026, 3, 31):
        s = t - dt.timedelta(hours=4)
        con.execute(f"""CREATE OR REPLACE TABLE inp AS SELECT *,
          CASE WHEN regexp_full_match(trim(split_part(location, '-', 1)), '[+-]?[0-9]+')
               THEN TRY_CAST(trim(split_part(location, '-', 1)) AS INTEGER) END AS cid
          FROM (SELECT * EXCLUDE (rn) FROM (
            SELECT *, row_number() OVER (PARTITION BY invoice_no, stock_code ORDER BY {order}) AS rn FROM (
              SELECT *, 'w' AS src FROM (
                SELECT * EXCLUDE (rn, landed_at) FROM (
                  SELECT *, row_number() OVER (PARTITION BY invoice_no, stock_code ORDER BY {order}) AS rn
                  FROM typed WHERE landed_at <= TIMESTAMP '{t}')
                WHERE rn = 1 AND invoice_ts >= TIMESTAMP '{s}' AND invoice_ts < TIMESTAMP '{t}')
              UNION ALL SELECT *, 'q' FROM q))
            WHERE rn = 1)""")
        known = f"SELECT country_id FROM ctry WHERE country_id IS NOT NULL AND landed_at <= TIMESTAMP '{t}'"
        n_in = con.execute("SELECT count(*) FROM inp").fetchall()[0][0]
        released = con.execute(f"SELECT count(*) FROM inp WHERE src = 'q' AND cid IN ({known})").fetchall()[0][0]
        con.execute(f"""CREATE OR REPLACE TABLE q AS SELECT invoice_no, stock_code, quantity, customer_id, location,
          invoice_ts FROM inp WHERE cid IS NULL OR cid NOT IN ({known})""")
        queued, oldest = con.execute("SELECT count(*), min(invoice_ts) FROM q").fetchall()[0]
        out.append((t, n_in, released, queued, oldest))
        t += dt.timedelta(hours=4)
    return out


def test_schedule_replay_matches_run_by_run(spark):
    base = data_dir("sf0.001")
    got = rows_of(runs.pending_queue_by_run(spark, base).collect())
    assert got == rows_of(replay_runs(base))


def test_keys_both_queued_and_delivered_count_once(spark, tmp_path):
    """Some delivered lines also stand in the starting queue, made up here with other times and countries."""
    import os

    import pyarrow as pa
    import pyarrow.parquet as pq

    base = data_dir("sf0.001")
    for name in TABLES:
        if name != "pending_queue":
            os.symlink(f"{base}/{name}.parquet", tmp_path / f"{name}.parquet")
    queue = pq.read_table(f"{base}/pending_queue.parquet")
    known = {(r["invoice_no"], r["stock_code"]) for r in queue.to_pylist()}
    lines = {(r["invoice_no"], r["stock_code"]): r for r in pq.read_table(f"{base}/order_feed.parquet").to_pylist()}
    places = queue["location"].to_pylist()
    times = [dt.datetime(2026, 2, 27, tzinfo=dt.timezone.utc), None, dt.datetime(2026, 3, 20, tzinfo=dt.timezone.utc)]
    again = [
        {"invoice_no": k[0], "stock_code": k[1], "quantity": 1, "customer_id": "c", "location": places[i % len(places)], "invoice_ts": times[i % 3]}
        for i, k in enumerate(sorted((k for k in lines if None not in k and k not in known))[::9])
    ]
    pq.write_table(pa.concat_tables([queue, pa.Table.from_pylist(again, schema=queue.schema)]), tmp_path / "pending_queue.parquet")
    assert len(again) > 100
    assert rows_of(runs.pending_queue_by_run(spark, str(tmp_path)).collect()) == rows_of(replay_runs(str(tmp_path)))
