"""Linear classifiers over the sets of n-grams that texts contain.

``gram_set`` gives the hashed three-byte sequences of a text as distinct
numbers below 2^16. ``fit`` learns a hinge-loss weight vector from the feature
sets of a bounded sample by dual coordinate descent: it visits one document at
a time and moves that document's dual variable to its best value.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DIMENSIONS = 1 << 16
_MIX = np.uint32(0x9E3779B1)  # 2^32 divided by the golden ratio, for multiplicative hashing


def gram_set(text: bytes) -> np.ndarray:
    """The distinct hashed three-byte sequences of a text; shorter texts have none."""
    wide = np.frombuffer(text, np.uint8).astype(np.uint32)
    packed = wide[:-2] << np.uint32(16) | wide[1:-1] << np.uint32(8) | wide[2:]
    found = np.zeros(DIMENSIONS, bool)
    found[packed * _MIX >> np.uint32(16)] = True
    return np.flatnonzero(found)


def fit(
    features: list[np.ndarray],
    values: list[np.ndarray],
    positive: np.ndarray,
    cost: float = 1.0,
    rounds: int = 20,
    dimensions: int = DIMENSIONS,
) -> tuple[np.ndarray, float]:
    """Weights and bias that separate positive from other documents.

    Each document is a set of feature numbers with their values. The classes
    weigh the same whatever their sizes. Without both classes all weights are 0.
    """
    weights, bias = np.zeros(dimensions), 0.0
    signs = np.where(positive, 1.0, -1.0)
    if len(signs) == 0 or abs(signs.sum()) == len(signs):
        return weights, float(signs[0]) if len(signs) else 0.0
    limits = cost * len(signs) / 2 / np.where(positive, positive.sum(), (~positive).sum())
    norms = np.array([v @ v for v in values]) + 1.0
    duals = np.zeros(len(signs))
    random = np.random.default_rng(0)
    for _ in range(rounds):
        for i in random.permutation(len(signs)):
            slope = signs[i] * (weights[features[i]] @ values[i] + bias) - 1
            moved = min(max(duals[i] - slope / norms[i], 0.0), limits[i]) - duals[i]
            if moved:
                duals[i] += moved
                weights[features[i]] += moved * signs[i] * values[i]
                bias += moved * signs[i]
    return weights, bias


def held_out(id_column: str) -> Column:
    """Whether a row is set aside from learning: a third of all ids, by checksum."""
    return F.crc32(F.col(id_column).cast("string").cast("binary")) % 3 == 1


def sample_per_label(rows: DataFrame, id_column: str, label: str, most: int) -> DataFrame:
    """At most ``most`` rows of each label, the same ones each time; NULL labels are left out.

    Rows are ranked within small shares of a label, so no label is ranked in one task.
    """
    shares = max(1, most // 50)
    share = F.pmod(F.xxhash64(id_column, F.lit("share")), F.lit(shares))
    order = Window.partitionBy(label, share).orderBy(F.xxhash64(id_column), id_column)
    chosen = rows.where(F.col(label).isNotNull()).withColumn("_rank", F.row_number().over(order))
    return chosen.where(F.col("_rank") <= most // shares).drop("_rank")
