"""Scoring documents by a classifier learned from labelled ones.

Each distinct three-byte sequence of a text is an indicator, scaled by how much
more often good documents contain it than bad ones (the log-count ratio of naive
Bayes); a linear hinge-loss model over the scaled indicators gives the score.
One more indicator tells how much a text of its length repeats itself, which the
set of its sequences does not show.

Only labels of documents outside the held-out third are learned from, at most
``most`` per label. A NULL text counts as empty. Without labels of both kinds
every document gets the same score.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from orderlens.llm.batches import add_columns
from orderlens.llm.linear import DIMENSIONS, fit, gram_set, held_out, sample_per_label

#: Labelled documents used of each label.
MOST_PER_LABEL = 3000

_LEVELS = 32  # steps of length, and of repetition, that the extra indicator tells apart


def features(text: str) -> np.ndarray:
    """The text's distinct sequences, and last the indicator of its length and repetition."""
    raw = text.encode()
    found = gram_set(raw)
    length = min(_LEVELS - 1, len(raw).bit_length())
    repeats = np.log2(max(1.0, (len(raw) - 2) / max(1, len(found))))
    return np.append(found, DIMENSIONS + _LEVELS * length + min(_LEVELS - 1, int(4 * repeats)))


@dataclass(frozen=True)
class QualityModel:
    ratios: np.ndarray
    weights: np.ndarray
    bias: float

    @staticmethod
    def _values(ratios: np.ndarray, found: np.ndarray) -> np.ndarray:
        values = ratios[found]
        values[:-1] /= np.sqrt(len(found))  # so that long texts do not outweigh short ones
        return values

    @classmethod
    def fit(cls, sets: list[np.ndarray], good: np.ndarray) -> QualityModel:
        size = DIMENSIONS + _LEVELS * _LEVELS
        counts = np.ones((2, size))
        for found, label in zip(sets, good):
            counts[int(label)][found] += 1
        shares = np.log(counts / counts.sum(axis=1, keepdims=True))
        ratios = shares[1] - shares[0]
        return cls(ratios, *fit(sets, [cls._values(ratios, s) for s in sets], good, dimensions=size))

    def score(self, text: str) -> float:
        """From 0 to 1; 0.5 lies on the border between the classes."""
        found = features(text)
        margin = self.weights[found] @ self._values(self.ratios, found) + self.bias
        return float(1 / (1 + np.exp(-2 * np.clip(margin, -20, 20))))


def learn_quality(
    docs: DataFrame, labels: DataFrame, label: str = "quality", id_column: str = "doc_id", text: str = "text", most: int = MOST_PER_LABEL
) -> QualityModel:
    """Fits the model to labelled documents outside the held-out third."""
    rows = labels.where(~held_out(id_column)).select(id_column, F.col(label).cast("int").alias("_label"))
    chosen = F.broadcast(sample_per_label(rows.where("_label IN (0, 1)"), id_column, "_label", most))

    def compute(texts: pa.Array) -> list[pa.Array]:
        return [pa.array([features(x).astype(np.int32) for x in texts.to_pylist()], pa.list_(pa.int32()))]

    known = docs.select(id_column, text).join(chosen, id_column)
    found = add_columns(known, lambda: compute, [T.StructField("_found", T.ArrayType(T.IntegerType()))], text, ["_label", id_column])
    table = found.orderBy(id_column).select("_label", "_found").toArrow()
    return QualityModel.fit([np.array(x) for x in table["_found"].to_pylist()], table["_label"].to_numpy() == 1)


def score_documents(docs: DataFrame, model: QualityModel, text: str = "text", keep: list[str] | None = None) -> DataFrame:
    """Adds ``score`` for each whole text, and ``predicted``: 1 from a score of 0.5 on, else 0."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def compute(texts: pa.Array) -> list[pa.Array]:
        return [pa.array([shared.value.score(x) for x in texts.to_pylist()], pa.float64())]

    scored = add_columns(docs, lambda: compute, [T.StructField("score", T.DoubleType())], text, keep)
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))
