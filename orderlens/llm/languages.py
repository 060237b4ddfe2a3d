"""Telling the language of texts, first by family and then within it.

Languages of one family share most short letter sequences, so a text's family
is decided first and the languages within it are then told apart by linear
support vector machines, one for each pair, that learn only what differs between
the two. The same kind of machines, one for each pair of families, decides the family.

Learned from documents with a language outside the held-out third, at most
``most`` per language. A text that is NULL or has no letter is ``und``
(undetermined) with score 0, and so is every text if nothing could be learned.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from orderlens.llm.batches import add_columns
from orderlens.llm.linear import fit, gram_set, held_out, sample_per_label

UNDETERMINED = "und"

#: Documents used of each language.
MOST_PER_LANGUAGE = 1000

#: Families of common languages, by ISO 639-1 code. A language not named here is a family of its own.
FAMILIES = {
    "germanic": ("da", "de", "en", "is", "nl", "no", "sv"),
    "romance": ("ca", "es", "fr", "gl", "it", "pt", "ro"),
    "slavic": ("be", "bg", "cs", "hr", "mk", "pl", "ru", "sk", "sl", "sr", "uk"),
    "uralic": ("et", "fi", "hu"),
    "turkic": ("az", "kk", "tr", "uz"),
    "indic": ("bn", "gu", "hi", "mr", "ne", "pa", "ur"),
}


def family_of(language: str) -> str:
    return next((name for name, members in FAMILIES.items() if language in members), language)


def features(text: str) -> np.ndarray:
    return gram_set(f" {text} ".encode().lower())


class PairwiseMachines:
    """One linear support vector machine for each pair of classes; the class that wins most pairs is chosen."""

    def __init__(self, sets: list[np.ndarray], labels: np.ndarray) -> None:
        self.names = sorted(set(labels.tolist()))
        self.pairs = list(combinations(range(len(self.names)), 2))
        self.weights, self.biases = [], []
        values = [np.full(len(s), 1 / np.sqrt(max(1, len(s)))) for s in sets]
        for a, b in self.pairs:
            rows = np.flatnonzero((labels == self.names[a]) | (labels == self.names[b]))
            weights, bias = fit([sets[i] for i in rows], [values[i] for i in rows], labels[rows] == self.names[a])
            self.weights.append(weights.astype(np.float32))
            self.biases.append(bias)

    def choose(self, found: np.ndarray) -> tuple[str, float]:
        """The winning class and, from 0 to 1, how clearly it won its closest pair."""
        wins, closest = np.zeros(len(self.names)), np.full(len(self.names), np.inf)
        for (a, b), weights, bias in zip(self.pairs, self.weights, self.biases):
            margin = weights[found].sum() / np.sqrt(max(1, len(found))) + bias
            wins[a if margin >= 0 else b] += 1
            closest[a], closest[b] = min(closest[a], margin), min(closest[b], -margin)
        best = max(range(len(self.names)), key=lambda i: (wins[i], closest[i]))
        return self.names[best], float(1 / (1 + np.exp(-2 * np.clip(closest[best], -20, 20))))


@dataclass(frozen=True)
class LanguageModel:
    families: PairwiseMachines
    within: dict[str, PairwiseMachines]

    @classmethod
    def fit(cls, sets: list[np.ndarray], languages: list[str]) -> LanguageModel:
        families = np.array([family_of(x) for x in languages], dtype=object)
        labels = np.array(languages, dtype=object)
        within = {}
        for name in set(families):
            rows = np.flatnonzero(families == name)
            within[name] = PairwiseMachines([sets[i] for i in rows], labels[rows])
        return cls(PairwiseMachines(sets, families), within)

    def predict(self, text: str) -> tuple[str, float]:
        if not self.within or not any(map(str.isalpha, text)):
            return UNDETERMINED, 0.0
        found = features(text)
        family, sure = self.families.choose(found)
        language, surer = self.within[family].choose(found)
        return language, sure * surer


def learn_languages(
    docs: DataFrame, language: str = "lang", id_column: str = "doc_id", text: str = "text", most: int = MOST_PER_LANGUAGE
) -> LanguageModel:
    """Fits the machines to documents outside the held-out third."""
    rows = docs.where(~held_out(id_column) & F.col(text).rlike(r"\p{L}")).select(id_column, F.col(language).alias("_label"))
    chosen = F.broadcast(sample_per_label(rows, id_column, "_label", most))

    def compute(texts: pa.Array) -> list[pa.Array]:
        return [pa.array([features(x).astype(np.int32) for x in texts.to_pylist()], pa.list_(pa.int32()))]

    known = docs.select(id_column, text).join(chosen, id_column)
    found = add_columns(known, lambda: compute, [T.StructField("_found", T.ArrayType(T.IntegerType()))], text, ["_label", id_column])
    table = found.orderBy(id_column).select("_label", "_found").toArrow()
    return LanguageModel.fit([np.array(x) for x in table["_found"].to_pylist()], table["_label"].to_pylist())


def predict_languages(docs: DataFrame, model: LanguageModel, text: str = "text", keep: list[str] | None = None) -> DataFrame:
    """Adds ``lang_pred`` and ``score`` for each whole text."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def compute(texts: pa.Array) -> list[pa.Array]:
        found = [shared.value.predict(x) for x in texts.to_pylist()]
        return [pa.array([x for x, _ in found], pa.string()), pa.array([x for _, x in found], pa.float64())]

    fields = [T.StructField("lang_pred", T.StringType()), T.StructField("score", T.DoubleType())]
    return add_columns(docs, lambda: compute, fields, text, keep)
