"""Short sketches by which near copies among many texts are counted once.

A text's three-word windows are hashed in ``SLOTS`` different ways, and the
least value of each is kept: two texts agree in a slot as often as they share
windows. Slots are joined to bands, which agree only if all their slots do, so
wider bands ask for closer copies. A text counts if it is the first one in every
band, so of a group of copies one text counts, however large the group is.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SLOTS = 36
_MIX = np.random.default_rng(7).integers(1, 1 << 63, SLOTS + 4, np.uint64) | np.uint64(1)


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ x >> np.uint64(32)) * _MIX[0]
    return x ^ x >> np.uint64(29)


def sketches(words: pa.DictionaryArray, text: np.ndarray, texts: int, bands: int) -> pa.Array:
    """One number for each band of each text; ``text`` tells which text each word is in, in order.

    Texts of fewer than three words have zeros.
    """
    import xxhash

    found = np.zeros((texts, bands), np.uint64)
    if len(text) >= 3:
        hashes = np.fromiter((xxhash.xxh64_intdigest(w) for w in words.dictionary.to_pylist()), np.uint64, len(words.dictionary))
        word = hashes[words.indices.to_numpy()]
        inside = text[:-2] == text[2:]
        window = _mixed(word[:-2] * _MIX[1] + word[1:-1] * _MIX[2] + word[2:] * _MIX[3])[inside]
        owner = text[:-2][inside]
        if len(owner):
            starts = np.flatnonzero(np.diff(owner, prepend=-1))
            for slot in range(SLOTS):
                least = np.minimum.reduceat(window * _MIX[4 + slot], starts)
                band = found[owner[starts], slot % bands]
                found[owner[starts], slot % bands] = _mixed(band + least)
    flat = pa.array(found.view(np.int64).ravel())
    return pa.ListArray.from_arrays(pa.array(np.arange(texts + 1, dtype=np.int32) * bands), flat)


def count_copies_once(texts: DataFrame, sketch: str, bands: int, group: str, values: list[str | Column]) -> DataFrame:
    """``group`` and the ``values`` of one text for each group of near copies in it.

    Texts that agree in their sketch and all values are one text.
    """
    banded = texts.select(group, F.struct(F.xxhash64(sketch).alias("_hash"), *values).alias("text"), F.posexplode(sketch).alias("band", "key"))
    first = banded.groupBy(group, "band", "key").agg(F.min("text").alias("text"))
    return first.groupBy(group, "text").count().where(F.col("count") == bands).select(group, "text.*").drop("_hash")
