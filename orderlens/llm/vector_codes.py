"""Compressing vectors to short codes by a codebook for each of their parts.

A vector becomes whole numbers and is cut into ``PARTS`` equal consecutive
parts. Each part position has its own codebook of ``ENTRIES`` entries, fitted by
k-means in whole numbers; a vector's code is the index of the nearest entry for
each part, so two hexadecimal digits stand for each part.

**The trie.** Parts repeat, and different parts often begin alike. So only the
distinct parts are kept, each with the number of its vectors, in lexicographic
order: the order in which a depth-first walk through their trie meets the
leaves. Walking down, a node's squared distances to all entries are its parent's
plus those of one more component, so parts that begin alike share that work. The
leaves take the nearest entry and add their part to it, as often as it occurs.
The walk covers a stretch of leaves at a time, depth by depth.

A round sends every task the codebooks, a few kilobytes, and brings back one sum
for each entry and component, however many vectors there are.

Vectors that are NULL or hold NULL, NaN or infinite components are dropped, and
so are those whose length differs from the vector with the least id. If the
length is no multiple of ``PARTS``, zeros fill the last part. Components beyond
``LIMIT`` in size count as ``LIMIT``, so that errors fit 64 bits. With fewer
vectors than ``ENTRIES``, codebooks have an entry for each vector. Repeated rows
count as vectors of their own. The sum of errors of a label is NULL if it exceeds
64 bits.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from orderlens.session import materialize

SCALE = 4096
LIMIT = 4096.0
PARTS = 8
ENTRIES = 16
ROUNDS = 6
#: Leaves of the trie that are walked at once.
STRETCH = 1 << 14


def whole_numbers(vector: str) -> Column:
    """The components times ``SCALE``, rounded down."""
    within = lambda x: F.greatest(F.lit(-LIMIT), F.least(F.lit(LIMIT), x.cast("double")))
    return F.transform(vector, lambda x: F.floor(within(x) * SCALE).cast("int"))


def _is_whole(vector: str) -> Column:
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    return F.coalesce(F.forall(vector, finite), F.lit(False))


def nearest_entries(parts: np.ndarray, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The nearest entry of each part and its squared distance; ties go to the lower index.

    ``parts`` are in lexicographic order. In each component, only parts that
    differ from the one before up to there are new nodes of the trie.
    """
    best = np.zeros(len(parts), np.int64)
    least = np.zeros(len(parts), np.int64)
    for start in range(0, len(parts), STRETCH):
        leaves = parts[start : start + STRETCH]
        is_new = np.ones(leaves.shape, bool)
        is_new[1:] = np.logical_or.accumulate(leaves[1:] != leaves[:-1], axis=1)
        reached = np.zeros((1, len(entries)), np.int64)
        node = np.zeros(len(leaves), np.int64)
        for depth in range(leaves.shape[1]):
            first = np.flatnonzero(is_new[:, depth])
            reached = reached[node[first]] + (leaves[first, depth, None] - entries[:, depth]) ** 2
            node = np.cumsum(is_new[:, depth]) - 1
        best[start : start + STRETCH] = reached.argmin(axis=1)[node]
        least[start : start + STRETCH] = reached.min(axis=1)[node]
    return best, least


def _matrix(lists: pa.Array) -> np.ndarray:
    """Lists of equal length as the rows of a matrix."""
    return lists.flatten().to_numpy().astype(np.int64).reshape(len(lists), -1)


def distinct_parts(vectors: DataFrame) -> DataFrame:
    """Each ``position``'s distinct parts with their number ``n``, in order within a partition."""
    size = F.expr(f"size(numbers) div {PARTS}")
    cut = F.transform(F.sequence(F.lit(0), F.lit(PARTS - 1)), lambda i: F.slice("numbers", i * size + 1, size))
    parts = vectors.select(F.posexplode(cut).alias("position", "part"))
    return parts.groupBy("position", "part").agg(F.count("*").alias("n")).sortWithinPartitions("position", "part")


def _next_codebooks(parts: DataFrame, codebooks: np.ndarray) -> np.ndarray:
    """Every entry replaced by the mean of the parts nearest to it, rounded down; unused ones stay."""

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # The last column of each entry counts its parts.
        sums = np.zeros((*codebooks.shape[:2], codebooks.shape[2] + 1), np.int64)
        for batch in batches:
            position, part, n = batch.column("position").to_numpy(), _matrix(batch.column("part")), batch.column("n").to_numpy()
            for p in np.unique(position):
                here = position == p
                best, _ = nearest_entries(part[here], codebooks[p])
                np.add.at(sums[p], best, np.column_stack([part[here], np.ones(here.sum(), np.int64)]) * n[here, None])
        used = np.argwhere(sums[:, :, -1:] + np.zeros_like(sums) > 0)
        columns = [pa.array(used[:, i].astype(np.int32)) for i in range(3)] + [pa.array(sums[tuple(used.T)])]
        yield pa.RecordBatch.from_arrays(columns, names=["position", "entry", "component", "total"])

    totals = parts.mapInArrow(add_up, "position int, entry int, component int, total long")
    # One row for each entry and component, whatever the number of vectors.
    rows = totals.groupBy("position", "entry", "component").agg(F.sum("total").alias("total")).toArrow()
    sums = np.zeros((*codebooks.shape[:2], codebooks.shape[2] + 1), np.int64)
    sums[tuple(rows[c].to_numpy() for c in ("position", "entry", "component"))] = rows["total"].to_numpy()
    count = sums[:, :, -1:]
    return np.where(count > 0, sums[:, :, :-1] // np.maximum(count, 1), codebooks)


def _with_codes(vectors: DataFrame, codebooks: np.ndarray, keep: list[str]) -> DataFrame:
    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows == 0:
                continue
            numbers = _matrix(batch.column("numbers"))
            codes = np.zeros((len(numbers), PARTS), np.uint8)
            error = np.zeros(len(numbers), np.int64)
            for p, part in enumerate(np.split(numbers, PARTS, axis=1)):
                order = np.lexsort(part.T[::-1])
                codes[order, p], distance = nearest_entries(part[order], codebooks[p])
                error[order] += distance
            code = pa.array([row.tobytes().hex() for row in codes])
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in keep), code, pa.array(error)], names=[*keep, "code", "error"])

    schema = T.StructType([vectors.schema[c] for c in keep] + [T.StructField("code", T.StringType()), T.StructField("error", T.LongType())])
    return vectors.select(*keep, "numbers").mapInArrow(assign, schema)


def codebooks_digest(codebooks: np.ndarray) -> str:
    """SHA-256 of all numbers of the codebooks by part, entry and component, joined by commas."""
    return hashlib.sha256(",".join(map(str, codebooks.ravel().tolist())).encode()).hexdigest()


def fit_codebooks(vectors: DataFrame, id_column: str = "vec_id") -> np.ndarray:
    """Codebooks by part position, entry and component, for ``vectors`` with a column ``numbers``."""
    seeds = np.array([r.numbers for r in vectors.orderBy(id_column, "numbers").limit(ENTRIES).select("numbers").collect()], np.int64)
    codebooks = seeds.reshape(len(seeds), PARTS, -1).transpose(1, 0, 2)
    parts = materialize(vectors.sparkSession, distinct_parts(vectors), "vector-parts")
    for _ in range(ROUNDS):
        codebooks = _next_codebooks(parts, codebooks)
    return codebooks


def compress_vectors(
    df: DataFrame, vector: str = "embedding", id_column: str = "vec_id", label: str = "label"
) -> tuple[DataFrame, np.ndarray]:
    """Ids and labels with ``code``, ``error`` (squared distance to what the code stands for) and
    ``label_error`` (its sum over the label), and the codebooks to read codes with."""
    spark = df.sparkSession
    whole = df.where(_is_whole(vector)).select(F.col(id_column).alias("id"), F.col(label).alias("label"), whole_numbers(vector).alias("numbers"))
    first = whole.orderBy("id", "numbers").select(F.size("numbers").alias("length")).first()
    length = first.length if first else 0
    if length == 0:
        empty = whole.limit(0).selectExpr("id", "label", "'' AS code", "0L AS error", "0L AS label_error")
        return empty.withColumnsRenamed({"id": id_column, "label": label}), np.zeros((PARTS, 0, 0), np.int64)
    whole = whole.where(F.size("numbers") == length)
    if length % PARTS:
        whole = whole.withColumn("numbers", F.concat("numbers", F.array_repeat(F.lit(0), PARTS - length % PARTS)))
    codebooks = fit_codebooks(whole, "id")
    coded = materialize(spark, _with_codes(whole, codebooks, ["id", "label"]), "vector-codes")
    by_label = coded.groupBy(F.col("label").alias("of")).agg(F.try_sum("error").alias("label_error"))
    found = coded.join(by_label, F.col("label").eqNullSafe(F.col("of"))).drop("of")
    return found.withColumnsRenamed({"id": id_column, "label": label}), codebooks
