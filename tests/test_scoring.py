"""Running median, spread and score: hand-worked cases and a brute-force check."""

from __future__ import annotations

import datetime as dt
import math
import random

import numpy as np
import pytest

from orderlens.operators import scoring

BATCH = "invoice_no string, stock_code string, product_name string, quantity int, invoice_ts timestamp, customer_id string"
HISTORY = "invoice_no string, stock_code string, product_name string, quantity int, price decimal(21,5)"
T0 = dt.datetime(2026, 3, 5, 10, 0)


def score_one(spark, earlier, new):
    history = spark.createDataFrame([(f"h{i}", "P", "p", q, None) for i, q in enumerate(earlier)], HISTORY)
    batch = spark.createDataFrame([("n1", "P", "p", new, T0, "c1")], BATCH)
    row = scoring.score_lines(batch, history).collect()[0]
    return row.median_quantity, row.stddev_quantity, row.quantity_deviation


@pytest.mark.parametrize(
    "earlier,new,median,std,score",
    [
        ([], 5, None, None, None),
        ([1], 50, 1, None, None),
        ([1, 1, 1], 50, 1, 0.0, None),
        ([1, 2, 3], 4, 2, 1.0, 2.0),
        ([1, 2, 3, 4], 5, 2, 1.290994, 2.323790),
        ([10, 11, 12], 1, 11, 1.0, -10.0),
        ([1, 1, 1, 1, 2], 2, 1, 0.447214, 2.236068),
        ([1, 1, 1, 1, 2, 2], 2, 1, 0.516398, 1.936492),
    ],
)
def test_hand_worked_scores(spark, earlier, new, median, std, score):
    got = score_one(spark, earlier, new)
    assert got[0] == median
    for value, want in ((got[1], std), (got[2], score)):
        assert (value is None) == (want is None)
        if want is not None:
            assert value == pytest.approx(want, abs=1e-6)


def test_tied_times_order_by_invoice(spark):
    """Two lines of one product in the same minute: the lower invoice is in the other's frame."""
    batch = spark.createDataFrame([("2", "P", "p", 9, T0, "c"), ("1", "P", "p", 4, T0, "c")], BATCH)
    history = spark.createDataFrame([], HISTORY)
    rows = {r.invoice_no: r for r in scoring.score_lines(batch, history).collect()}
    assert rows["1"].n_frame == 0 and rows["1"].median_quantity is None
    assert rows["2"].n_frame == 1 and rows["2"].median_quantity == 4


def brute_force(history, lines):
    """Frame of each line: its product's history plus earlier lines by (time, invoice)."""
    out = {}
    for code in {line[1] for line in lines}:
        past = [q for c, q in history if c == code and q is not None]
        mine = sorted((line for line in lines if line[1] == code), key=lambda r: (r[4], r[0]))
        for inv, _, _, q, _ts, _ in mine:
            frame = sorted(past)
            n = len(frame)
            med = frame[(n + 1) // 2 - 1] if n else None
            sd = math.sqrt(sum((x - sum(frame) / n) ** 2 for x in frame) / (n - 1)) if n >= 2 else None
            dev = (q - med) / sd if q is not None and med is not None and sd else None
            out[inv] = (n, med, sd, dev)
            if q is not None:
                past.append(q)
    return out


@pytest.mark.parametrize("seed", [1, 2])
def test_chunked_scoring_equals_brute_force(spark, seed):
    """Small chunks force the hot product across many tasks; results must not change."""
    rnd = random.Random(seed)
    codes = ["HOT"] * 8 + ["A", "B", "C"]
    lines = []
    for i in range(400):
        code = rnd.choice(codes)
        q = rnd.choice([None, 1, 1, 2, 3, 5, 8, 40, 300, -2, 0])
        ts = T0 + dt.timedelta(minutes=rnd.randrange(0, 600, 7))
        lines.append((f"{i:05d}", code, code.lower(), q, ts, f"c{rnd.randrange(20)}"))
    history = [(rnd.choice(codes), rnd.choice([None, 1, 2, 2, 3, 4, 50])) for _ in range(150)]
    history_df = spark.createDataFrame([(f"h{i}", c, "x", q, None) for i, (c, q) in enumerate(history)], HISTORY)
    batch_df = spark.createDataFrame(lines, BATCH)
    want = brute_force(history, lines)
    for chunk_rows in (7, 1000):
        got = {r.invoice_no: r for r in scoring.score_lines(batch_df, history_df, chunk_rows=chunk_rows).collect()}
        assert set(got) == set(want)
        for inv, (n, med, sd, dev) in want.items():
            row = got[inv]
            assert row.n_frame == n and row.median_quantity == med
            assert (row.stddev_quantity is None) == (sd is None)
            if sd is not None:
                assert row.stddev_quantity == pytest.approx(sd, rel=1e-9)
            assert (row.quantity_deviation is None) == (dev is None)
            if dev is not None:
                assert row.quantity_deviation == pytest.approx(dev, rel=1e-9, abs=1e-9)


def test_kth_smallest_equals_sorting():
    rnd = np.random.default_rng(3)
    values, counts = rnd.integers(0, 37, 200), rnd.integers(0, 4, 200)
    start = rnd.integers(0, 200, 500)
    end = rnd.integers(start, 200) + 1
    ranges = [np.sort(np.repeat(values[a:b], counts[a:b])) for a, b in zip(start, end)]
    real = np.array([len(r) > 0 for r in ranges])
    k = np.array([rnd.integers(0, max(len(r), 1)) + 1 for r in ranges])
    got = scoring.kth_smallest(values, counts, start, end, k)
    assert got[real].tolist() == [int(r[i - 1]) for r, i in zip(ranges, k) if len(r)]


def test_large_quantities_and_long_histories_stay_exact(spark):
    top = 2**31 - 1
    assert score_one(spark, [top, top - 1, top], top)[:2] == (top, pytest.approx(3**-0.5))
    assert score_one(spark, [-top, top], 0)[:2] == (-top, pytest.approx(top * 2**0.5))
    counts = spark.createDataFrame([("P", 5, 10**12), ("P", 6, 1)], "stock_code string, quantity int, n long")
    batch = spark.createDataFrame([("n1", "P", "p", 9, T0, "c1")], BATCH)
    row = scoring.score_lines(batch, None, history_counts=counts).collect()[0]
    assert row.median_quantity == 5 and row.stddev_quantity == pytest.approx(1e-6, rel=1e-9)


def test_self_baseline_puts_the_batch_in_its_own_history(spark):
    history = spark.createDataFrame([(f"h{i}", "P", "p", q, None) for i, q in enumerate([1, 1, 1, 1])], HISTORY)
    batch = spark.createDataFrame([("n1", "P", "p", 2, T0, "c")], BATCH)
    row = scoring.score_lines(batch, history, self_baseline=True).collect()[0]
    # Frame: 1, 1, 1, 1 and the line itself (2) as history.
    assert row.n_frame == 5 and row.median_quantity == 1
    assert row.quantity_deviation == pytest.approx(2.236068, abs=1e-6)
