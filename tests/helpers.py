"""Comparing Spark results with DuckDB results, order-insensitively."""

from __future__ import annotations

import datetime as dt
import decimal
import os
from pathlib import Path


def norm(value):
    if isinstance(value, float):
        return round(value, 6)
    if isinstance(value, decimal.Decimal):
        return round(float(value), 5)
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return value
    if isinstance(value, list):
        return tuple(value)
    return value


def rows_of(records) -> list[tuple]:
    def key(r):
        return tuple((x is None, str(x)) for x in r)

    return sorted((tuple(norm(x) for x in r) for r in records), key=key)


TABLES = ("order_feed", "price_feed", "country_feed", "pending_queue", "sale_item_history", "published_sales")


def data_dir(name: str) -> str:
    """A folder of test tables under TEST_DATA_DIR (sf0.001, sf0.01, sf0.1, or odd beside them)."""
    root = os.environ["TEST_DATA_DIR"]
    path = Path(root) / name
    if not path.exists():
        path = Path(root).parent / name
    return str(path)


def duck_views(base: str):
    import duckdb

    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{base}/{t}.parquet'")
    return con
