"""Finding near copies of texts by SimHash fingerprints and covering hash tables.

A text's fingerprint has 64 bits: each bit is the majority among the XXH64
hashes of the text's word shingles, so texts that share most shingles differ in
few bits. Texts are linked when their fingerprints differ in at most ``radius``
bits, and every text gets the smallest id that links lead to.

**Covering tables.** Every bit position gets a non-zero vector of ``radius + 1``
bits, and every non-zero vector of that length makes one table, keyed by the
fingerprint bits whose own vector has an odd product with it. For any
``radius`` positions there is a table that uses none of them, so two linked
fingerprints agree on the whole key of at least one table: no pair is missed.

**Large groups.** Copies share a fingerprint and are dealt with once. Inside a
bucket no pairs are listed: each fingerprint offers itself and every version of
itself with up to ``radius / 2`` unused bits flipped, and links to the smallest
fingerprint that offers the same. Two fingerprints offer something in common
exactly if they differ in at most ``radius`` bits (for an even radius), so the
work grows with the number of fingerprints, not with its square.

Words are runs without ASCII white space, with A-Z lower-cased. A text of fewer
words than a shingle is one shingle; a text without words, or NULL, has the
fingerprint zero and is linked like any other. Ids must not be NULL; repeated
rows get the same component.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from orderlens.llm.batches import add_columns
from orderlens.llm.components import smallest_reachable
from orderlens.session import materialize

BITS = 64
SEED = 42


def fingerprint(text: str, shingle_words: int) -> int:
    """The SimHash of one text, as a signed 64-bit number."""
    import xxhash

    words = text.encode().lower().split()
    if not words:
        return 0
    shingles = [b" ".join(words)] if len(words) < shingle_words else map(
        b" ".join, zip(*(words[i:] for i in range(shingle_words)))
    )
    hashes = np.fromiter((xxhash.xxh64_intdigest(s, SEED) for s in shingles), "<u8")
    ones = np.zeros(BITS, np.int64)
    for start in range(0, len(hashes), 1 << 16):
        part = hashes[start : start + (1 << 16)]
        ones += np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<i8")[0])


def add_fingerprints(df: DataFrame, shingle_words: int = 3, text: str = "text", keep: list[str] | None = None) -> DataFrame:
    """Adds ``fingerprint``, a 64-bit number, for each whole text."""

    def compute(texts: pa.Array) -> list[pa.Array]:
        return [pa.array([fingerprint(x, shingle_words) for x in texts.to_pylist()], pa.int64())]

    return add_columns(df, lambda: compute, [T.StructField("fingerprint", T.LongType())], text, keep)


def covering_masks(radius: int) -> list[int]:
    """Key bits of each table, such that any ``radius`` bits are unused by some table."""
    size = 1 << (radius + 1)
    vectors = [1 + i % (size - 1) for i in range(BITS)]
    return [
        sum(1 << i for i, v in enumerate(vectors) if (v & table).bit_count() % 2)
        for table in range(1, size)
    ]


def _signed(value: int) -> int:
    return value - (1 << BITS) if value >> (BITS - 1) else value


def fingerprint_links(fingerprints: DataFrame, radius: int = 2) -> DataFrame:
    """Links between distinct ``fingerprint`` values at most ``radius`` bits apart.

    Returns ``a`` and ``b``, where following links from any fingerprint reaches
    every other that pairwise comparison would reach, and nothing else.
    """
    if radius % 2:
        raise ValueError("the radius must be even, so that two fingerprints can meet halfway")
    tables = []
    for number, mask in enumerate(covering_masks(radius)):
        unused = [1 << i for i in range(BITS) if not mask >> i & 1]
        flips = [_signed(sum(c)) for n in range(radius // 2 + 1) for c in combinations(unused, n)]
        tables.append(F.struct(F.lit(number).alias("number"), F.lit(_signed(mask)).alias("mask"), F.lit(flips).alias("flips")))
    keyed = fingerprints.select("fingerprint", F.explode(F.array(*[
        F.struct(t["number"].alias("table"), t["mask"].bitwiseAND(F.col("fingerprint")).alias("key")) for t in tables
    ])).alias("k")).select("fingerprint", "k.*")
    shared = keyed.groupBy("table", "key").agg(F.count("*").alias("n"), F.min("fingerprint").alias("first")).where("n > 1")
    flips = F.element_at(F.array(*[t["flips"] for t in tables]), F.col("table") + 1)
    offers = (
        keyed.join(shared.drop("first"), ["table", "key"])
        .select("table", "fingerprint", F.explode(flips).alias("flip"))
        .select("table", "fingerprint", F.col("fingerprint").bitwiseXOR(F.col("flip")).alias("offer"))
    )
    meeting = offers.groupBy("table", "offer").agg(F.min("fingerprint").alias("a"), F.collect_set("fingerprint").alias("others"))
    return meeting.where(F.size("others") > 1).select("a", F.explode("others").alias("b")).where("a != b").distinct()


def near_copy_groups(fingerprints: DataFrame, radius: int = 2, id_column: str = "doc_id") -> DataFrame:
    """Adds ``component_id``, the smallest id reachable over links, to rows with a ``fingerprint``.

    The links and groups are worked out among distinct fingerprints only.
    """
    spark = fingerprints.sparkSession
    classes = materialize(
        spark, fingerprints.groupBy("fingerprint").agg(F.min(id_column).alias("least")), "fingerprints"
    )
    links = fingerprint_links(classes, radius)
    named = links.join(classes.withColumnsRenamed({"fingerprint": "a", "least": "x"}), "a").join(
        classes.withColumnsRenamed({"fingerprint": "b", "least": "y"}), "b"
    )
    groups = smallest_reachable(named.select(F.col("x").alias("a"), F.col("y").alias("b")))
    roots = classes.join(groups, classes["least"] == groups["node"], "left").select(
        "fingerprint", F.coalesce("component", "least").alias("component_id")
    )
    return fingerprints.drop("component_id").join(roots, "fingerprint")


def drop_near_copies(docs: DataFrame, shingle_words: int = 3, radius: int = 2, id_column: str = "doc_id", text: str = "text") -> DataFrame:
    """Keeps one text of each group of near copies: the one with the smallest id, once.

    Rows without an id cannot be told apart by it, so all of them stay.
    """
    spark = docs.sparkSession
    unnamed, docs = docs.where(F.col(id_column).isNull()), docs.where(F.col(id_column).isNotNull())
    marked = materialize(spark, add_fingerprints(docs, shingle_words, text, keep=[id_column]), "texts")
    kept = near_copy_groups(marked, radius, id_column).where(F.col(id_column) == F.col("component_id")).select(id_column).distinct()
    return docs.join(kept, id_column, "left_semi").dropDuplicates([id_column]).select(unnamed.columns).union(unnamed)
