"""Linking texts that share most of their word shingles, by min-max hashing.

A text's set holds its distinct shingles of ``SHINGLE_WORDS`` words. Two texts
are linked if their sets have a Jaccard similarity of at least ``SIMILARITY``.

**Signatures.** Each of ``PERMUTATIONS`` hash functions puts all shingles in a
random order, and both the first and the last one of a set are kept. Either is
the same for two sets with a probability equal to their similarity, so each
function is worked out once for two places of the signature. ``ROWS`` places form a
band; texts that agree in a whole band are compared. A pair right at the limit
agrees in none of the bands with a probability of 3 in a million. One bit for each
place, kept beside the bands, tells early that a pair is far from similar.

**Large groups.** Texts with the same set are one class. In a bucket of classes
that agree in a band, all are first compared with a single one: that which shares
bands with the most others, as the original of many edited copies does. Following
the links found, most buckets hold a single group, and no more pairs are needed:
only classes outside their bucket's main group are compared with the rest. All
pairs are confirmed on the whole sets, so no link is guessed.

Words are runs without ASCII white space, with A-Z lower-cased. A text with fewer
words than a shingle has them all as its one shingle. A text without words, or
NULL, has an empty set and is linked with nothing, and so is a row without an
id. Repeated rows get the same group.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from orderlens.llm.batches import Compute, add_columns
from orderlens.llm.components import smallest_reachable
from orderlens.llm.marks import marked, marks
from orderlens.session import materialize

SHINGLE_WORDS = 4
SIMILARITY_PERCENT = 80
ROWS = 4
PERMUTATIONS = 48
BANDS = 2 * PERMUTATIONS // ROWS
#: Differing bits, of one for each place, beyond which a pair can't be similar:
#: a pair at the limit differs in 10 of 96 on average, in more than 30 once in a hundred million.
MOST_BITS = 30
#: The same for the classes of buckets with several groups, which have so many times 64 bits more:
#: a pair at the limit differs in 102 of 1,024 on average, in more than 160 once in a hundred million.
FINE_LONGS = 16
MOST_FINE_BITS = 160

_RANDOM = np.random.default_rng(11).integers(1, 1 << 63, PERMUTATIONS + SHINGLE_WORDS + 2 + 32 * FINE_LONGS, np.uint64) | np.uint64(1)
_ORDERS, _PLACES, _MIX, _FINE_ORDERS = np.split(_RANDOM, np.cumsum([PERMUTATIONS, SHINGLE_WORDS, 2]))


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ x >> np.uint64(32)) * _MIX[0]
    x = (x ^ x >> np.uint64(29)) * _MIX[1]
    return x ^ x >> np.uint64(32)


def shingle_sets(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all texts' distinct shingles, text after text, and how many each text has."""
    import xxhash

    split = pc.ascii_split_whitespace(pc.ascii_lower(texts))
    words = split.flatten()
    real = pc.greater(pc.binary_length(words), 0)
    text = pc.list_parent_indices(split).to_numpy()[real.to_numpy(zero_copy_only=False)]
    coded = words.filter(real).dictionary_encode()
    if len(coded) == 0:
        return np.zeros(0, np.uint64), np.zeros(len(texts), np.int64)
    word = np.fromiter(map(xxhash.xxh64_intdigest, coded.dictionary.to_pylist()), np.uint64, len(coded.dictionary))[coded.indices.to_numpy()]

    n = np.bincount(text, minlength=len(texts))
    ends = np.cumsum(n)
    shingles = np.maximum(n - SHINGLE_WORDS + 1, np.minimum(n, 1))
    owner = np.repeat(np.arange(len(texts)), shingles)
    start = (ends - n)[owner] + np.arange(len(owner)) - (np.cumsum(shingles) - shingles)[owner]
    value = np.zeros(len(owner), np.uint64)
    for place in range(SHINGLE_WORDS):
        at = start + place
        value += np.where(at < ends[owner], word[np.minimum(at, len(word) - 1)] * _PLACES[place], np.uint64(0))
    value = _mixed(value)
    order = np.lexsort((value, owner))
    value, owner = value[order], owner[order]
    first = np.append(True, (value[1:] != value[:-1]) | (owner[1:] != owner[:-1]))
    return value[first], np.bincount(owner[first], minlength=len(texts))


def _lists(values: np.ndarray, sizes: np.ndarray) -> pa.Array:
    offsets = np.concatenate([[0], np.cumsum(sizes)]).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(values.view(np.int64)))


def _signature(value: np.ndarray, starts: np.ndarray, orders: np.ndarray) -> Iterator[np.ndarray]:
    """The first and the last shingle of every set in each order, one place of the signature after the other."""
    for order in orders:
        placed = value * order
        yield np.minimum.reduceat(placed, starts)
        yield np.maximum.reduceat(placed, starts)


def _bit(found: np.ndarray) -> np.ndarray:
    return found >> np.uint64(7) & np.uint64(1)


def summarise(texts: pa.Array) -> list[pa.Array]:
    """For each text the size of its set, two sums that tell sets apart, its bands and its bits."""
    value, n = shingle_sets(texts)
    filled = np.flatnonzero(n)
    sums = np.zeros((2, len(n)), np.uint64)
    bands = np.zeros((len(n), BANDS), np.uint64)
    bits = np.zeros((len(n), 128), bool)
    if len(filled):
        starts = (np.cumsum(n) - n)[filled]
        for i in range(2):
            sums[i, filled] = np.add.reduceat(_mixed(value * _ORDERS[i]), starts)
        for place, found in enumerate(_signature(value, starts, _ORDERS)):
            # Both ends of an order go to different bands, as they aren't independent.
            band = place // 2 // ROWS + place % 2 * BANDS // 2
            bands[filled, band] = _mixed(bands[filled, band] + found + np.uint64(band + 1))
            bits[filled, place] = _bit(found)
    packed = np.packbits(bits, axis=1).view(np.int64)
    return [
        pa.array(n),
        *(pa.array(s.view(np.int64)) for s in sums),
        _lists(bands[filled].ravel(), np.where(n > 0, BANDS, 0)),
        pa.array(packed[:, 0].copy()),
        pa.array(packed[:, 1].copy()),
    ]


def fine_bits(texts: pa.Array) -> list[pa.Array]:
    """One bit for each place of a longer signature, as 64-bit numbers."""
    value, n = shingle_sets(texts)
    filled = np.flatnonzero(n)
    bits = np.zeros((len(n), 64 * FINE_LONGS), bool)
    if len(filled):
        for place, found in enumerate(_signature(value, (np.cumsum(n) - n)[filled], _FINE_ORDERS)):
            bits[filled, place] = _bit(found)
    return [_lists(np.packbits(bits, axis=1).view(np.uint64).ravel(), np.full(len(n), FINE_LONGS))]


_SUMMARY = [
    T.StructField("n_shingles", T.LongType()),
    T.StructField("sum_a", T.LongType()),
    T.StructField("sum_b", T.LongType()),
    T.StructField("bands", T.ArrayType(T.LongType())),
    T.StructField("bits_a", T.LongType()),
    T.StructField("bits_b", T.LongType()),
]


def _sizes_fit(a: str, b: str) -> str:
    return f"100 * least({a}, {b}) >= {SIMILARITY_PERCENT} * greatest({a}, {b})"


def _may_be_similar(a: str, b: str) -> str:
    return (
        f"{_sizes_fit(a + '.n', b + '.n')} AND bit_count({a}.bits_a ^ {b}.bits_a) + bit_count({a}.bits_b ^ {b}.bits_b) <= {MOST_BITS}"
    )


def _of_texts(ids: DataFrame, texts: DataFrame, compute: Compute) -> DataFrame:
    """A list of numbers as ``found`` for the texts with these ids, and a few others."""
    wanted = marked(texts, "xxhash64(id)", marks(ids, "xxhash64(id)"))
    field = T.StructField("found", T.ArrayType(T.LongType()))
    return materialize(texts.sparkSession, add_columns(wanted, lambda: compute, [field], keep=["id"]), "shingles")


def _confirmed(pairs: DataFrame, texts: DataFrame) -> DataFrame:
    """Those of the pairs ``a`` and ``b`` of ids whose whole sets are similar."""
    spark = pairs.sparkSession
    pairs = materialize(spark, pairs, "pairs")
    sets = _of_texts(pairs.selectExpr("explode(array(a, b)) AS id"), texts, lambda x: [_lists(*shingle_sets(x))])
    both = pairs.join(sets.toDF("a", "x"), "a").join(sets.toDF("b", "y"), "b")
    common = F.size(F.array_intersect("x", "y"))
    similar = 100 * common >= SIMILARITY_PERCENT * (F.size("x") + F.size("y") - common)
    return materialize(spark, both.where(similar).select("a", "b"), "links")


def _linked_classes(classes: DataFrame, texts: DataFrame) -> DataFrame:
    """``node`` and ``component`` for the classes that are linked with others."""
    spark = classes.sparkSession
    about = F.struct("id", F.col("n_shingles").alias("n"), "bits_a", "bits_b").alias("one")
    entries = classes.select(F.explode("bands").alias("bucket"), about)
    buckets = entries.groupBy("bucket").agg(F.count("*").alias("size")).where("size > 1")
    shared = materialize(spark, entries.join(buckets, "bucket"), "buckets")
    company = shared.groupBy(F.col("one.id").alias("id")).agg(F.sum("size").alias("company"))
    ranked = shared.join(company, F.col("one.id") == F.col("id")).select("bucket", F.struct("company", "one").alias("ranked"))
    first = ranked.groupBy("bucket").agg(F.max("ranked").alias("first")).select("bucket", F.col("first.one").alias("first"))
    shared = materialize(spark, shared.drop("size").join(first, "bucket"), "buckets")

    near_first = shared.where(f"one.id != first.id AND {_may_be_similar('first', 'one')}")
    links = _confirmed(near_first.selectExpr("least(first.id, one.id) AS a", "greatest(first.id, one.id) AS b").distinct(), texts)
    groups = materialize(spark, smallest_reachable(links), "groups")

    # A bucket with more than one group may hide links that don't involve its first class.
    placed = shared.join(groups, F.col("one.id") == F.col("node"), "left").select(
        "bucket", "one", F.col("first.id").alias("first"), F.coalesce("component", "one.id").alias("component")
    )
    placed = materialize(spark, placed, "buckets")
    sizes = placed.groupBy("bucket", "component").agg(F.count("*").alias("n"))
    mixed = sizes.groupBy("bucket").agg(F.max(F.struct("n", "component")).alias("main"), F.count("*").alias("groups"), F.sum("n").alias("size"))
    mixed = mixed.where("groups > 1 AND size > 2").select("bucket", F.col("main.component").alias("main"))
    # The first class has been compared with all others.
    open_ = materialize(spark, placed.where("one.id != first").drop("first").join(mixed, "bucket"), "buckets")
    fine = _of_texts(open_.selectExpr("one.id"), texts, fine_bits)
    open_ = open_.join(fine, F.col("one.id") == F.col("id")).join(classes.select("id", "bands"), "id")
    open_ = materialize(spark, open_.selectExpr("bucket", "component", "main", "id", "one.n", "found", "bands"), "buckets")
    outside = open_.where("component != main").selectExpr("bucket", "component AS of", "struct(id, n, found, bands) AS x")
    apart = " + ".join(f"bit_count(x.found[{i}] ^ found[{i}])" for i in range(FINE_LONGS))
    pairs = outside.join(open_, "bucket").where(
        f"of != component AND (component = main OR x.id < id) AND {_sizes_fit('x.n', 'n')} AND {apart} <= {MOST_FINE_BITS}"
        # Similar classes share many buckets; their pair is made in the first of them.
        " AND array_min(array_intersect(x.bands, bands)) = bucket"
    )
    more = _confirmed(pairs.selectExpr("least(x.id, id) AS a", "greatest(x.id, id) AS b").distinct(), texts)
    return smallest_reachable(links.union(more)) if not more.isEmpty() else groups


def link_copies(docs: DataFrame, id_column: str = "doc_id", text: str = "text") -> DataFrame:
    """For each row its id, ``n_shingles`` and ``component_id``, the smallest id that links lead to."""
    spark = docs.sparkSession
    texts = docs.select(F.col(id_column).alias("id"), F.col(text).alias("text"))
    sets = materialize(spark, add_columns(texts, lambda: summarise, _SUMMARY, keep=["id"]), "text-sets")
    same = ["n_shingles", "sum_a", "sum_b"]
    alike = sets.where("n_shingles > 0 AND id IS NOT NULL").groupBy(*same)
    classes = materialize(
        spark, alike.agg(F.min("id").alias("id"), *[F.any_value(c).alias(c) for c in ("bands", "bits_a", "bits_b")]), "classes"
    )
    groups = _linked_classes(classes, texts)
    roots = classes.join(groups, F.col("id") == F.col("node"), "left").select(*same, F.coalesce("component", "id").alias("component_id"))
    named = sets.select("id", *same).join(roots, same, "left")
    component = F.when(F.col("id").isNotNull(), F.coalesce("component_id", "id"))
    return named.select(F.col("id").alias(id_column), "n_shingles", component.alias("component_id"))


def drop_copies(docs: DataFrame, id_column: str = "doc_id", text: str = "text") -> DataFrame:
    """Keeps one text of each group of linked ones, that with the smallest id; rows without an id all stay."""
    groups = link_copies(docs, id_column, text)
    gone = groups.where(F.col(id_column) != F.col("component_id")).select(id_column)
    return docs.join(gone, id_column, "left_anti")
