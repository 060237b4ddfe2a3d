"""Scoring order quantities against each product's earlier quantities.

A line's *frame* is every past published quantity of its product plus the
quantities of the batch's earlier lines of that product, ordered by
(invoice_ts, invoice_no); the line itself is excluded and NULLs are ignored.
From the frame come the exact lower median (the smallest value v with at least
half the values <= v), the sample standard deviation, and the score
(quantity - median) / stddev.

Spark has no running exact median, and a plain window would sort each
product's whole history and batch in one task, where a best-selling product
becomes a straggler. The frame is therefore kept as counts per
(product, quantity):

1. History is summarised as counts per (stock_code, quantity): a partial
   aggregation, never a sort of the raw rows.
2. Each product's batch lines are cut into chunks of about ``chunk_rows``
   consecutive lines in time order (one chunk for most products, many for a
   best seller), from running counts per invoice time. Lines with the same
   time always share a chunk, so chunks follow the frame order.
3. The quantity counts of every earlier chunk plus history, per chunk, come
   from a running sum over chunks within each (product, quantity) -- a window
   over at most a few thousand rows -- expanded to the chunks that follow.
4. Starting counts and lines are sorted by chunk and time, and scored a whole
   Arrow batch at a time, many small products together. The medians of all lines
   are found at once, one bit of the value after the other, and the deviations
   come from exact running sums.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from orderlens import schemas

# Target number of batch lines scored together.
CHUNK_ROWS = 200_000
# Scores are compared after rounding to this many decimals, so that values
# equal to the threshold in exact arithmetic are not flagged by rounding noise.
SCORE_DIGITS = 9
THRESHOLD = 2.0

BATCH_COLUMNS = ["invoice_no", "stock_code", "product_name", "quantity", "invoice_ts", "customer_id"]
SCORED = StructType(
    [f for f in schemas.ANOMALY.fields]
    + [StructField("n_frame", LongType(), True)]
)
_CHUNK = "_chunk"

# The scorer below travels to executors by value, so they need numpy and pyarrow
# but not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def batch_products(batch: DataFrame) -> DataFrame:
    return batch.select("stock_code").distinct()


def relevant_history(history: DataFrame, batch: DataFrame) -> DataFrame:
    """Past sale items of the products in the batch, repeats kept."""
    return history.join(batch_products(batch), "stock_code", "left_semi").select(*history.columns)


def quantity_counts(rows: DataFrame) -> DataFrame:
    """How often each non-NULL quantity occurs per product: the whole frame
    history a scorer needs, a few rows per product however long the history."""
    return rows.where(F.col("quantity").isNotNull()).groupBy("stock_code", "quantity").agg(
        F.count(F.lit(1)).alias("n")
    )


def _history_counts(history: DataFrame | None, batch: DataFrame, self_baseline: bool,
                    counts: DataFrame | None = None) -> DataFrame:
    parts = []
    if history is not None:
        parts.append(quantity_counts(relevant_history(history, batch).select("stock_code", "quantity")))
    if counts is not None:
        parts.append(counts.join(batch_products(batch), "stock_code", "left_semi").select("stock_code", "quantity", "n"))
    if self_baseline:
        parts.append(quantity_counts(batch.select("stock_code", "quantity")))
    if not parts:
        return quantity_counts(batch.select("stock_code", "quantity").limit(0))
    merged = parts[0]
    for part in parts[1:]:
        merged = merged.unionByName(part)
    return merged.groupBy("stock_code", "quantity").agg(F.sum("n").cast("long").alias("n"))


def _chunk_lines(batch: DataFrame, chunk_rows: int) -> tuple[DataFrame, DataFrame]:
    """Batch lines with their chunk number, and per product the number of chunks.

    Lines are counted per (product, invoice time); a running sum of those
    counts in time order (a window over one product's distinct times, a few
    tens of thousands of rows at most) gives each time its chunk, so chunks hold
    about ``chunk_rows`` lines each however bursty the sales, follow the frame
    order, and never split lines that share a time.
    """
    per_time = batch.groupBy("stock_code", F.col("invoice_ts").alias("_ts")).agg(F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy("stock_code").orderBy(F.col("_ts").asc_nulls_last()).rowsBetween(
        Window.unboundedPreceding, -1
    )
    chunked = per_time.select(
        "stock_code",
        "_ts",
        F.floor(F.coalesce(F.sum("_n").over(before), F.lit(0)) / F.lit(chunk_rows)).cast("int").alias(_CHUNK),
    )
    chunks = chunked.groupBy("stock_code").agg((F.max(_CHUNK) + 1).alias("_chunks"))
    cond = (batch["stock_code"] == chunked["stock_code"]) & batch["invoice_ts"].eqNullSafe(chunked["_ts"])
    lines = batch.join(chunked, cond).select(batch["*"], chunked[_CHUNK])
    return lines, chunks


def _starting_counts(lines: DataFrame, history_counts: DataFrame, chunks: DataFrame) -> DataFrame:
    """Per (product, chunk, quantity): how many frame values precede the chunk."""
    in_chunks = lines.where(F.col("quantity").isNotNull()).groupBy("stock_code", _CHUNK, "quantity").agg(
        F.count(F.lit(1)).alias("n")
    )
    counts = in_chunks.unionByName(history_counts.withColumn(_CHUNK, F.lit(-1)))
    w = Window.partitionBy("stock_code", "quantity").orderBy(_CHUNK)
    running = counts.select(
        "stock_code",
        "quantity",
        _CHUNK,
        F.sum("n").over(w.rowsBetween(Window.unboundedPreceding, 0)).alias("before"),
        F.lead(_CHUNK).over(w).alias("_next"),
    ).join(chunks, "stock_code")
    first = F.col(_CHUNK) + 1
    upto = F.coalesce(F.col("_next"), F.col("_chunks") - 1)
    return running.select(
        "stock_code",
        F.explode(F.when(first <= upto, F.sequence(first, upto))).alias(_CHUNK),
        "quantity",
        F.col("before").cast("long").alias("before"),
    )


def kth_smallest(values: np.ndarray, counts: np.ndarray, start: np.ndarray, end: np.ndarray, k: np.ndarray) -> np.ndarray:
    """For each range ``start[i]:end[i]`` of a sequence, its ``k[i]``-th smallest value, counted from 1.

    ``values`` are integers from 0, and each stands for ``counts`` equal ones. All
    ranges are answered together: for each bit from the highest, the sequence is
    parted into values without and with it, and every range goes on in the part
    that holds its answer.
    """
    found = np.zeros(len(k), np.int64)
    for bit in reversed(range(int(values.max(initial=0)).bit_length())):
        high = (values >> bit & 1).astype(bool)
        lows = np.concatenate([[0], np.cumsum(~high)])
        low_counts = np.concatenate([[0], np.cumsum(np.where(high, 0, counts))])
        below = low_counts[end] - low_counts[start]
        up = k > below
        k = np.where(up, k - below, k)
        start, end = (np.where(up, lows[-1] + at - lows[at], lows[at]) for at in (start, end))
        found |= up.astype(np.int64) << bit
        parted = np.concatenate([np.flatnonzero(~high), np.flatnonzero(high)])
        values, counts = values[parted], counts[parted]
    return found


def _group_starts(rows: pa.Table) -> np.ndarray:
    """Where each chunk of a product begins in sorted rows."""
    changed = np.zeros(rows.num_rows, bool)
    changed[0] = True
    for name in ("stock_code", _CHUNK):
        column = rows[name].combine_chunks()
        changed[1:] |= pc.not_equal(column[1:], column[:-1]).to_numpy(zero_copy_only=False)
    return np.flatnonzero(changed)


def _score_groups(rows: pa.Table) -> Iterator[pa.RecordBatch]:
    """Scores the lines of whole chunks; each chunk's starting counts come before its lines."""
    known = rows["quantity"].is_valid().to_numpy()
    quantity = rows["quantity"].fill_null(0).to_numpy().astype(np.int64)
    counts = np.where(known, rows["before"].fill_null(1).to_numpy(), 0)
    starts = _group_starts(rows)
    line = np.flatnonzero(rows["before"].is_null().to_numpy())
    start = np.repeat(starts, np.diff(starts, append=rows.num_rows))[line]

    # Sums of squares beyond 64 bits take Python's integers.
    largest = int(np.abs(quantity).max()) ** 2 * max(int(counts.sum()), 1)
    exact = quantity.astype(np.int64 if largest < 1 << 62 else object)

    def in_frame(x: np.ndarray) -> np.ndarray:
        running = np.concatenate([[0], np.cumsum(x)])
        return running[line] - running[start]

    n, total, squares = in_frame(counts), in_frame(counts * exact), in_frame(counts * exact * exact)
    distinct, ranks = np.unique(quantity, return_inverse=True)
    median = distinct[kth_smallest(ranks, counts, start, line, (n + 1) // 2)]
    # With the mean's whole part m and d = x - m, the squared deviations are the sum of
    # d * (d - 1), which is whole, and rest * (n - rest) / n: nothing cancels.
    size = np.maximum(n, 1)
    mean, rest = total // size, (total % size).astype(np.float64)
    whole = (squares - mean * total - mean * (total % size) - total % size).astype(np.float64)
    stddev = np.sqrt((whole + rest * ((size - rest) / size)) / np.maximum(n - 1, 1))
    scored = known[line] & (n >= 2) & (stddev > 0)
    deviation = (quantity[line] - median) / np.where(scored, stddev, 1)

    lines = rows.take(pa.array(line))
    new = {
        "median_quantity": pa.array(median.astype(np.int32), mask=n == 0),
        "stddev_quantity": pa.array(stddev, mask=n < 2),
        "quantity_deviation": pa.array(deviation, mask=~scored),
        "n_frame": pa.array(n.astype(np.int64)),
    }
    names = [f.name for f in SCORED.fields]
    yield from pa.table([new[c] if c in new else lines[c] for c in names], names=names).to_batches()


def _score_sorted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Scores sorted rows as soon as their chunk is complete."""
    held, last = [], None
    for batch in batches:
        if not batch.num_rows:
            continue
        group = [batch[c][-1].as_py() for c in ("stock_code", _CHUNK)]
        if group == last:
            held.append(batch)
            continue
        rows = pa.Table.from_batches([*held, batch])
        complete = int(_group_starts(rows)[-1])
        if complete:
            yield from _score_groups(rows[:complete])
        held, last = rows[complete:].to_batches(), group
    if held:
        yield from _score_groups(pa.Table.from_batches(held))


def score_lines(batch: DataFrame, history: DataFrame | None, chunk_rows: int = CHUNK_ROWS,
                self_baseline: bool = False, history_counts: DataFrame | None = None) -> DataFrame:
    """Every batch line with n_frame, median_quantity, stddev_quantity and quantity_deviation.

    ``batch`` holds priced lines with invoice_ts and customer_id; ``history``
    holds past sale items (stock_code, quantity), repeats counted, and/or
    ``history_counts`` the same history already summarised by
    ``quantity_counts`` (kept up to date by incremental jobs). With
    ``self_baseline`` every batch line is also part of the history, as when the
    batch is published before it is scored.
    """
    batch = batch.select(*BATCH_COLUMNS)
    lines, chunks = _chunk_lines(batch, chunk_rows)
    past = _history_counts(history, batch, self_baseline, history_counts)
    start = _starting_counts(lines, past, chunks)
    rows = lines.withColumn("before", F.lit(None).cast("long")).unionByName(start, allowMissingColumns=True)
    in_order = rows.repartition("stock_code", _CHUNK).sortWithinPartitions(
        "stock_code", _CHUNK, F.col("before").isNull(), F.col("invoice_ts").asc_nulls_last(), F.col("invoice_no").asc_nulls_last()
    )
    return in_order.mapInArrow(_score_sorted, SCORED)


def is_flagged(threshold: float = THRESHOLD) -> F.Column:
    return F.abs(F.round("quantity_deviation", SCORE_DIGITS)) > threshold


def flag_anomalies(scored: DataFrame, threshold: float = THRESHOLD, since=None) -> DataFrame:
    """Lines whose rounded absolute score exceeds the threshold, both directions;
    with ``since``, only lines invoiced after that time."""
    flagged = scored.where(is_flagged(threshold))
    if since is not None:
        flagged = flagged.where(F.col("invoice_ts") > since)
    return flagged.select(*schemas.columns(schemas.ANOMALY))
