"""Removing lines that say nearly the same as an earlier line of the corpus.

Two lines are similar if their sets of words have a Jaccard similarity of at
least ``SIMILARITY``. All similar pairs of distinct word sets are found by an
exact set-similarity join:

* Words are ordered by rarity, the same way everywhere. Each word that only one
  of two sets has comes between two common words at most, so similar sets have two
  neighbours in common, and this among the first two fifths of each, where words
  are rare. Only sets that share such a couple are compared. Single words would
  be shared by far more sets, the larger the corpus.
* A pair is dropped early if its sizes or parities of the sets (64 or 128 bits)
  show that too few words can be common.
* The rest are verified on the whole sets.

Words are what stands between blanks or tabs, in lower case. The join carries
only hashes of couples; the texts of the few lines that must be verified are read again.

A line goes if a line before it, in order of document id and position, has the
same or a similar word set, whether that one stays or not. Lines without words
always stay, and so do all documents, if need be with an empty text; a NULL text
stays NULL. Rows that repeat a document's id count as that document. Everything
is done by built-in functions.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderlens.llm.marks import marked, marks, slot_table
from orderlens.session import materialize

#: From 0.75 on, similar sets that differ are sure to share a couple.
SIMILARITY = 0.8

#: Sets of so many words at most have parities of 64 bits only.
SHORT = 60
#: Smaller sets are similar to none but their copies.
LEAST_WORDS = 4
#: Couples are joined in so many parts, one after another, as all at once would take several times the corpus on disk.
PARTS = 4
#: Hash buckets for counting words. A word is taken to be as common as its bucket.
BUCKETS = 1 << 16


def _apart(a: str, b: str) -> str:
    """At least so many words are in one of two sets only."""
    return (
        f"CASE WHEN least({a}.n, {b}.n) > {SHORT} THEN bit_count({a}.odd ^ {b}.odd) + bit_count({a}.even ^ {b}.even)"
        f" ELSE bit_count({a}.odd ^ {b}.odd ^ {a}.even ^ {b}.even) END"
    )


def _may_be_similar(a: str, b: str) -> str:
    """Whether the sizes and parities of two sets allow them to be similar."""
    # D: doubles, as decimals would take most of the join's time.
    common = f"({SIMILARITY / (1 + SIMILARITY)}D * ({a}.n + {b}.n) - 1e-6D)"
    return (
        f"least({a}.n, {b}.n) >= {SIMILARITY}D * greatest({a}.n, {b}.n) - 1e-6D"
        f" AND {_apart(a, b)} <= {a}.n + {b}.n - 2 * {common}"
    )


def _lines(docs: DataFrame, id_column: str, text: str) -> DataFrame:
    clean = F.replace(F.replace(F.lower(text), F.lit("\r"), F.lit("")), F.lit("\t"), F.lit(" "))
    return docs.select(F.col(id_column).alias("id"), F.posexplode(F.split(clean, "\n")).alias("pos", "line"))


def word_sets(docs: DataFrame, id_column: str = "doc_id", text: str = "text") -> DataFrame:
    """For each line with words: the set's hash, size and parities, and hashes of the couples among its rarest words."""
    words = docs.select(F.explode(F.split(F.lower(text), " ")).alias("w"))
    counts = words.groupBy(F.expr(f"cast(xxhash64(w) & {BUCKETS - 1} as int)").alias("slot")).count()
    level = slot_table(counts.select("slot", F.expr("shiftleft(cast(2 * log2(count) as long), 56)").alias("value")), BUCKETS)
    split = _lines(docs, id_column, text).select("id", "pos", F.array_remove(F.split("line", " "), "").alias("line"))
    # A word's number: how common it is, then its hash.
    number = f"level[cast(h & {BUCKETS - 1} as int)] | shiftrightunsigned(h, 8)"
    hashes = "array_distinct(transform(line, w -> xxhash64(w)))"
    numbers = split.where("size(line) > 0").withColumn("level", level).select(
        "id", "pos", F.sort_array(F.expr(f"transform({hashes}, h -> {number})")).alias("words")
    )
    # Bit k tells whether an odd number of words end in k. Of long sets, ``odd`` has the words with bit 6 alone.
    every = "aggregate(words, 0L, (x, w) -> x ^ shiftleft(1L, cast(w & 63 as int)))"
    odd = "aggregate(words, 0L, (x, w) -> x ^ shiftleft(shiftrightunsigned(w, 6) & 1L, cast(w & 63 as int)))"
    parities = numbers.withColumn("every", F.expr(every)).withColumn(
        "odd", F.expr(f"CASE WHEN size(words) > {SHORT} THEN {odd} ELSE every END")
    )
    # Of two similar sets, let x words be in this one only and y in the other only: before the first common couple
    # come at most 2x + y words, which is most for y = 0.
    last = f"cast({2 * (1 - SIMILARITY)}D * size(words) + 1e-6D as int)"
    couples = f"transform(slice(words, 1, {last} + 1), (w, i) -> hash(w, words[i + 1]))"
    return parities.select(
        "id",
        "pos",
        F.xxhash64("words").alias("set_id"),
        F.size("words").alias("n"),
        "odd",
        F.expr("every ^ odd").alias("even"),
        F.expr(f"CASE WHEN size(words) >= {LEAST_WORDS} THEN {couples} END").alias("couples"),
    )


def _entries(sets: DataFrame) -> DataFrame:
    """Each set under each of its couples; ``s`` tells the set, its place first."""
    return sets.select(F.explode("couples").alias("couple"), F.struct("id", "pos", "n", "odd", "even").alias("s"))


def _best_candidates(pairs: DataFrame) -> DataFrame:
    """Of the pairs of sets ``a`` and ``b``, the closest ``a`` for each ``b``, by their places."""
    apart = F.expr(_apart("a", "b"))
    best = F.min_by(F.struct("a.id", "a.pos"), F.struct(apart, "a.id", "a.pos")).alias("a")
    return pairs.groupBy(F.col("b.id").alias("id_b"), F.col("b.pos").alias("pos_b")).agg(best).selectExpr(
        "a.id AS id_a", "a.pos AS pos_a", "id_b", "pos_b"
    )


def first_candidates(sets: DataFrame, part: int) -> DataFrame:
    """For each set that may be similar to an earlier one by a couple of this part, the most promising such pair.

    Many versions of one line would make as many pairs as the square of their
    number. So a set that may be similar to the very first set under a couple is
    paired with that one only; the others under that couple come up in
    ``other_candidates`` if it proves not to be similar after all.
    """
    entries = _entries(sets).where(f"pmod(couple, {PARTS}) = {part}")
    first = F.min("s").over(Window.partitionBy("couple"))
    led = entries.withColumn("first", first).withColumn("led", F.expr(f"first < s AND {_may_be_similar('first', 's')}"))
    pairs = entries.withColumnRenamed("s", "a").join(led.where("first < s").withColumnRenamed("s", "b"), "couple")
    fits = f"CASE WHEN led THEN a = first ELSE a < b AND {_may_be_similar('a', 'b')} END"
    return _best_candidates(pairs.where(fits).select("a", "b"))


def other_candidates(sets: DataFrame, open_places: DataFrame) -> DataFrame:
    """All pairs that may be similar for the sets at ``open_places``."""
    later = _entries(sets.join(open_places, ["id", "pos"], "left_semi")).withColumnRenamed("s", "b")
    earlier = marked(_entries(sets), "xxhash64(couple)", marks(later, "xxhash64(couple)")).withColumnRenamed("s", "a")
    pairs = earlier.join(later, "couple").where(f"a < b AND {_may_be_similar('a', 'b')}")
    return pairs.selectExpr("a.id AS id_a", "a.pos AS pos_a", "b.id AS id_b", "b.pos AS pos_b").distinct()


def _similar(pairs: DataFrame, lines: DataFrame) -> DataFrame:
    """The later places of those pairs whose whole word sets are similar."""
    spark = pairs.sparkSession
    ends = pairs.selectExpr("id_a AS id", "pos_a AS pos").union(pairs.selectExpr("id_b", "pos_b"))
    wanted = marked(lines, "xxhash64(id, pos)", marks(ends, "xxhash64(id, pos)"))
    hashes = F.expr("array_distinct(transform(array_remove(split(line, ' '), ''), w -> xxhash64(w)))")
    words = materialize(spark, wanted.select("id", "pos", hashes.alias("words")), "words")
    both = pairs.join(words.toDF("id_a", "pos_a", "x"), ["id_a", "pos_a"]).join(words.toDF("id_b", "pos_b", "y"), ["id_b", "pos_b"])
    common = F.size(F.array_intersect("x", "y"))
    return both.where(common >= SIMILARITY * (F.size("x") + F.size("y") - common) - 1e-6).select("id_b", "pos_b").distinct()


def repeated_lines(docs: DataFrame, id_column: str = "doc_id", text: str = "text") -> DataFrame:
    """For each document with any, the positions (from 0) of its lines that repeat earlier ones."""
    spark = docs.sparkSession
    lines = materialize(spark, word_sets(docs, id_column, text), "lines")
    place, first = F.struct("id", "pos"), F.col("first")
    copied = lines.groupBy("set_id").agg(F.min(place).alias("first"), F.count("*").alias("lines")).where("lines > 1").drop("lines")
    copied = materialize(spark, copied, "copied-sets")
    # Only sets that occur again need be moved to find their first place.
    known = marks(copied, "set_id")
    again = marked(lines, "set_id", known).join(copied, "set_id", "left")
    once = marked(lines, "set_id", known, wanted=False)
    sets = once.union(again.where(first.isNull() | (place == first)).select(once.columns)).drop("set_id")
    sets = materialize(spark, sets, "word-sets")
    texts = _lines(docs, id_column, text)
    # One similar line is enough, so each line's best candidates are verified before any others.
    found = [materialize(spark, first_candidates(sets, part), "pairs") for part in range(PARTS)]
    best = reduce(DataFrame.union, found).distinct()
    similar = materialize(spark, _similar(best, texts), "similar")
    still_open = best.selectExpr("id_b AS id", "pos_b AS pos").subtract(similar)
    others = materialize(spark, other_candidates(sets, still_open), "pairs")
    similar = similar.union(_similar(others, texts))

    copies = again.where(place != first)
    gone = copies.select("id", "pos").union(similar)
    removed = gone.groupBy(F.col("id").alias(id_column)).agg(F.sort_array(F.collect_set("pos")).alias("removed_lines"))
    return materialize(spark, removed, "repeated-lines")


def drop_repeated_lines(docs: DataFrame, id_column: str = "doc_id", text: str = "text") -> DataFrame:
    """The documents without the lines that repeat earlier ones; adds ``removed_lines``, their positions."""
    gone = repeated_lines(docs, id_column, text)
    order = [*[c for c in docs.columns if c != "removed_lines"], "removed_lines"]
    ids, rows = f"xxhash64({id_column})", docs.drop("removed_lines")
    changed = marks(gone, ids)
    lines = F.split(text, "\n")
    stay = F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), F.col("removed_lines"))
    left = F.array_join(F.transform(stay, lambda i: F.get(lines, i)), "\n")
    # Documents that keep all their lines need not be moved to be joined.
    touched = marked(rows, ids, changed).join(gone, id_column, "left").withColumn(
        text, F.when(F.col("removed_lines").isNull(), F.col(text)).otherwise(left)
    )
    whole = marked(rows, ids, changed, wanted=False).withColumn("removed_lines", F.lit(None))
    return touched.select(order).union(whole.select(order)).withColumn(
        "removed_lines", F.coalesce("removed_lines", F.array().cast("array<int>"))
    )
