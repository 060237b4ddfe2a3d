"""Sketch reports against exact answers and their stated error bounds."""

from __future__ import annotations

import math

from orderlens.plans import inputs, quality

from helpers import data_dir, duck_views


def rank_ok(values: list[int], v: int, p: float) -> bool:
    """v is present and one of its 1-based ranks lies within 1% of n from ceil(p * n)."""
    n = len(values)
    ranks = [i + 1 for i, x in enumerate(values) if x == v]
    target = math.ceil(p * n)
    return bool(ranks) and min(abs(r - target) for r in ranks) <= 0.01 * n


def test_quantiles_within_rank_bound(spark):
    base = data_dir("odd")
    lines = inputs.priced_lines(spark, base).where("quantity IS NOT NULL").select("stock_code", "quantity")
    exact = {}
    for r in lines.collect():
        exact.setdefault(r.stock_code, []).append(r.quantity)
    got = quality.approx_product_quantity_quantiles(spark, base).collect()
    assert len(got) == len(exact)
    for row in got:
        values = sorted(exact[row.stock_code])
        assert row.n == len(values)
        for p, v in ((0.25, row.q25), (0.5, row.q50), (0.75, row.q75), (0.99, row.q99)):
            assert rank_ok(values, v, p), (row.stock_code, p, v)


def test_daily_buyers_within_bound(spark):
    base = data_dir("sf0.001")
    got = {r.date: r.n_customers_approx for r in quality.approx_daily_buyers(spark, base).collect()}
    exact = {}
    sales = inputs.sales(spark, base).where("invoice_ts IS NOT NULL AND customer_id IS NOT NULL")
    for r in sales.selectExpr("to_date(invoice_ts) AS d", "customer_id").distinct().groupBy("d").count().collect():
        exact[r.d] = r["count"]
    assert set(got) == set(exact)
    for day, n in exact.items():
        assert got[day] == n if n < 100 else abs(got[day] - n) <= 0.05 * n


def test_heavy_hitters_are_the_top_products(spark):
    base = data_dir("odd")
    got = [(r.stock_code, r.n_lines_est) for r in quality.heavy_hitter_products(spark, base).collect()]
    exact = duck_views(base).execute(
        "SELECT stock_code, count(*) FROM order_feed WHERE stock_code IS NOT NULL "
        "GROUP BY 1 ORDER BY 2 DESC, 1 LIMIT 20"
    ).fetchall()
    assert got == [tuple(r) for r in exact]
