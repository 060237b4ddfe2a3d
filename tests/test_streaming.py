"""Landing CSV files as a stream, restarts, and incremental gold on hand-made files."""

from __future__ import annotations

import datetime as dt
import os
from decimal import Decimal

import pytest

from orderlens import schemas
from orderlens.operators import gold
from orderlens.plans import inputs
from orderlens.sources import csv as csv_source
from orderlens.streaming import revenue

ORDER_HEADER = "InvoiceNo,StockCode,Quantity,InvoiceDate,CustomerID,Country"


def write_file(folder, name, lines, mtime):
    os.makedirs(folder, exist_ok=True)
    path = os.path.join(folder, name)
    with open(path, "w", encoding="utf-8") as fh:
        fh.write("\n".join(lines) + "\n")
    os.utime(path, (mtime, mtime))
    return path


def test_csv_scan_keeps_quoted_commas_and_rejects_bad_headers(spark, scratch_dir):
    inbox = os.path.join(scratch_dir, "products")
    write_file(inbox, "products_20260302_000000.csv", [
        "StockCode,ProductName,ProductDescription,Date,UnitPrice",
        '1040,"Action, ""Deluxe""",Sports,2026-03-02, 7.95 ',
    ], 1_700_000_000)
    rows = csv_source.scan_csv(spark, inbox, "price").collect()
    assert rows[0].product_name == 'Action, "Deluxe"' and rows[0].unit_price == " 7.95 "
    assert rows[0].source_file.endswith("products_20260302_000000.csv")

    swapped = os.path.join(scratch_dir, "swapped")
    write_file(swapped, "products_20260302_000000.csv", [
        "ProductName,StockCode,ProductDescription,Date,UnitPrice", "x,1,y,2026-03-02,1",
    ], 1_700_000_000)
    with pytest.raises(Exception):
        csv_source.scan_csv(spark, swapped, "price").collect()


def test_missing_day_is_an_empty_batch(spark, scratch_dir):
    df = csv_source.scan_csv_day(spark, scratch_dir, "2026-03-02", "order")
    assert df.count() == 0 and df.schema == schemas.RAW_ORDER


def test_window_revenue_ignores_arrival_order(spark, scratch_dir):
    lines = spark.createDataFrame(
        [("1", "A", dt.datetime(2026, 3, 2, 1), Decimal("1.5")), ("1", "B", dt.datetime(2026, 3, 2, 2), Decimal("2")),
         ("2", "A", dt.datetime(2026, 3, 2, 5), None), ("3", "A", dt.datetime(2026, 3, 2, 3, 59), Decimal("1"))],
        "invoice_no string, stock_code string, invoice_ts timestamp, price decimal(21,5)")
    out = os.path.join(scratch_dir, "rev")
    revenue.process_batch(spark, lines.where("invoice_no = '1'"), 0, out)
    revenue.process_batch(spark, lines.where("invoice_no <> '1'"), 1, out)
    revenue.process_batch(spark, lines.where("invoice_no <> '1'"), 1, out)
    got = {(r.window_start.hour, r.n_invoices, r.n_lines, r.revenue) for r in revenue.read_window_revenue(spark, out).collect()}
    assert got == {(0, 2, 3, Decimal("4.5")), (4, 1, 1, None)}


def test_priced_lines_inputs_cover_the_whole_folder(spark):
    assert inputs.priced_lines(spark, os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")).count() > 0


def test_daily_csv_loads_into_silver_once(spark, scratch_dir):
    from orderlens.plans import silver as silver_jobs

    root = os.path.join(scratch_dir, "landed")
    day = os.path.join(root, "2026", "03", "02")
    write_file(day, "logs_20260302_100000.csv", [
        ORDER_HEADER, "1,A,2,02/03/2026 09:00,c1,7-1", "1,A,2,02/03/2026 09:00,c1,7-1", "2,B,x,bad,c2,9-1"],
        1_700_000_000)
    warehouse = os.path.join(scratch_dir, "warehouse")
    first = silver_jobs.load_landed_day(spark, root, "order", "2026-03-02", warehouse).count()
    again = silver_jobs.load_landed_day(spark, root, "order", "2026-03-02", warehouse).count()
    assert first == again == 2
    assert silver_jobs.load_landed_day(spark, root, "price", "2026-03-03", warehouse).count() == 0
    silver_jobs.ensure_silver_tables(spark, "shop_silver")
    assert spark.catalog.tableExists("shop_silver.order_lines")


def raw_orders(spark, *rows):
    file, landed = "logs.csv", dt.datetime(2026, 3, 2, 12)
    return spark.createDataFrame([(*r, file, landed) for r in rows], schemas.RAW_ORDER)


def test_short_csv_line_is_kept_and_missing_folder_is_an_error(spark, scratch_dir):
    write_file(os.path.join(scratch_dir, "2026/03/02"), "logs_20260302_100000.csv", [
        ORDER_HEADER, "1,A,2,02/03/2026 09:00,c1,7-1", "2,A"], 1_700_000_000)
    rows = csv_source.scan_csv_day(spark, scratch_dir, "2026-03-02", "order").collect()
    assert sorted((r.invoice_no, r.quantity) for r in rows) == [("1", "2"), ("2", None)]
    with pytest.raises(FileNotFoundError):
        csv_source.scan_csv_day(spark, os.path.join(scratch_dir, "none"), "2026-03-02", "order")
