"""Grouping spelling variants: words one edit apart, the rare ones under the common ones.

Two words are near if one inserted, deleted or replaced character turns one
into the other. A word's form is its most frequent near word, if that is at
least ``RATIO`` times as frequent; following forms leads to the root.

**Search.** A sorted list of words is scanned for all words at once. The edit
matrix between a word and a listed one has a row for each character of the
listed word, of which only three cells can hold one edit or less. Neighbours in
the list share their first characters and so the first rows: these are worked
out once for the whole range of words that begin alike, and a range is skipped as
soon as its shared beginning takes more than one edit.

**Lists.** The vocabulary is dealt into many short lists. With ``m`` the shorter
word's length, cut into ``BLOCKS`` blocks, the edit lies in one of them, and near
words agree before and after it. So each word goes on one list for each block, with
the words that have the same characters around the block; the pair is found on
the list of the block with the first difference, and only there. Few words fit on
a list, as they differ in one block alone.

Words are those of a table with ``word`` and ``n``; NULL words are no words.
"""

from __future__ import annotations

import re
import zlib
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlens.llm.batches import pieces
from orderlens.session import materialize

MIN_LENGTH = 6
MIN_COUNT = 5
RATIO = 5
BLOCKS = 3
#: One of so many different words of a text loses a character, to have misspellings to find.
SLIP = 199
#: Characters of listed words that are compared at once.
LISTED = 1 << 20
#: Different words a task counts before it passes them on.
COUNTED = 1 << 18

_RUNS = re.compile(f"[a-zÀ-ÿ]{{{MIN_LENGTH},}}")


def words_with_slips(text: str, name: str, slip: int = SLIP) -> Iterator[tuple[str, int]]:
    """The words of a text with their number; A-Z are lower-cased.

    A word whose CRC-32, together with the text's ``name``, is a multiple of
    ``slip`` loses the character at that number modulo its length.
    """
    before = zlib.crc32(f"{name}:".encode())
    for word, n in Counter(_RUNS.findall(text.encode().lower().decode())).items():
        code = zlib.crc32(word.encode(), before)
        if code % slip == 0:
            at = code % len(word)
            word = word[:at] + word[at + 1 :]
            if len(word) < MIN_LENGTH:
                continue
        yield word, n


def count_words(docs: DataFrame, id_column: str = "doc_id", text: str = "text") -> DataFrame:
    """``word`` and ``n`` for all words of the texts that are long and frequent enough.

    A NULL text has no words; a NULL id counts as an empty one.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = Counter()

        def counted() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(found.keys(), pa.string()), pa.array(found.values(), pa.int64())], names=["word", "n"])

        for batch in batches:
            for piece in pieces(batch, "text"):
                for name, words in zip(piece.column("id").to_pylist(), piece.column("text").to_pylist()):
                    for word, n in words_with_slips(words or "", name or ""):
                        found[word] += n
                if len(found) > COUNTED:
                    yield counted()
                    found.clear()
        yield counted()

    texts = docs.select(F.col(id_column).cast("string").alias("id"), F.col(text).alias("text"))
    counts = texts.mapInArrow(count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))
    return counts.where(F.col("n") >= MIN_COUNT)


def _on_lists(words: DataFrame) -> DataFrame:
    """Each word on its lists: the shorter length ``m``, the ``block`` that may differ and a hash of the rest."""

    def place(m: Column, block: int) -> Column:
        start, end = (F.expr(f"cast(m * {b} div {BLOCKS} AS int)") for b in (block, block + 1))
        after = F.length("word") - m + end
        around = F.xxhash64(F.substring("word", F.lit(1), start), F.substring("word", after + 1, F.length("word")))
        return F.struct(F.lit(block).alias("block"), around.alias("around"))

    sized = words.select("word", "n", F.explode(F.array(F.length("word"), F.length("word") - 1)).alias("m")).where("m > 0")
    listed = sized.select("m", "word", "n", F.explode(F.array(*[place(F.col("m"), b) for b in range(BLOCKS)])).alias("at"))
    return listed.select("m", "at.block", "at.around", "word", "n")


def _characters(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """The words' code points as rows of a matrix, zeros after the end, and their lengths."""
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    width = int(lengths.max()) + 2
    filled = "".join(w.ljust(width, "\0") for w in words)
    return np.frombuffer(filled.encode("utf-32-le"), np.uint32).reshape(len(words), width), lengths


def near_pairs(words: list[str], lists: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places ``a`` and ``b`` of all ordered pairs of words one edit apart on the same list.

    ``words`` are sorted within each list; ``lists`` numbers the lists in order.
    """
    letters, lengths = _characters(words)
    is_first = np.ones((len(words), letters.shape[1] + 1), bool)  # of the words of its list that begin alike, by length of beginning
    is_first[1:, 0] = lists[1:] != lists[:-1]
    is_first[1:, 1:] = letters[1:] != letters[:-1]
    np.logical_or.accumulate(is_first, axis=1, out=is_first)

    # Every word meets its whole list, with the row of the edit matrix for an empty beginning.
    word = np.arange(len(words))
    range_ = np.cumsum(is_first[:, 0]) - 1
    less, same, more = np.full(len(word), 2), np.zeros(len(word), int), np.ones(len(word), int)
    found = []
    for depth in range(letters.shape[1] - 1):
        # Ranges split by their next letter.
        firsts = np.flatnonzero(is_first[:, depth + 1])
        parts = np.searchsorted(firsts, np.append(np.flatnonzero(is_first[:, depth]), len(words)))
        n = np.diff(parts)[range_]
        source = np.repeat(np.arange(len(word)), n)
        range_ = parts[range_][source] + np.arange(len(source)) - np.repeat(np.cumsum(n) - n, n)
        word, less, same, more = word[source], less[source], same[source], more[source]
        letter = letters[firsts[range_], depth]

        ended = letter == 0
        edits = np.choose(np.clip(lengths[word[ended]] - depth + 1, 0, 3), [less[ended], same[ended], more[ended], 2])
        fits = (edits == 1) & (np.abs(lengths[word[ended]] - depth) <= 1)
        found.append((word[ended][fits], firsts[range_[ended][fits]]))

        below = np.minimum(less + (letter != letters[word, depth - 1]), same + 1) if depth else np.ones(len(word), int)
        middle = np.minimum(np.minimum(same + (letter != letters[word, depth]), more + 1), below + 1)
        above = np.minimum(more + (letter != letters[word, depth + 1]), middle + 1)
        alive = ~ended & (np.minimum(np.minimum(below, middle), above) <= 1)
        word, range_, less, same, more = word[alive], range_[alive], below[alive], middle[alive], above[alive]
        if not len(word):
            break
    return tuple(np.concatenate(side) for side in zip(*found))


def _near_words(batch: pa.Table) -> pa.RecordBatch:
    """For each word with near words on these whole lists: their number and the most frequent one."""
    words = batch.column("word").to_pylist()
    m, block, around, n = (batch.column(c).to_numpy() for c in ("m", "block", "around", "n"))
    changes = (np.diff(m, prepend=-1) != 0) | (np.diff(block, prepend=-1) != 0) | np.append(True, around[1:] != around[:-1])
    a, b = near_pairs(words, np.cumsum(changes))
    letters, lengths = _characters(words)
    # Each pair belongs to the list of its shorter length and of the block with its first difference.
    at = np.minimum((letters[a] != letters[b]).argmax(axis=1), m[a] - 1)
    own = np.minimum(lengths[a], lengths[b]) == m[a]
    own &= (m[a] * block[a] // BLOCKS <= at) & (at < m[a] * (block[a] + 1) // BLOCKS)
    a, b = a[own], b[own]
    order = np.lexsort((b, -n[b], a))
    a, b = a[order], b[order]
    each, first, count = np.unique(a, return_index=True, return_counts=True)
    word = batch.column("word").combine_chunks()
    columns = [word.take(pa.array(each)), pa.array(count), pa.array(-n[b[first]]), word.take(pa.array(b[first]))]
    return pa.RecordBatch.from_arrays(columns, names=["word", "n_near", "minus_n", "form"])


def _search_by_length(lists: pa.Table) -> Iterator[pa.RecordBatch]:
    """Searches the lists of each length on their own, so one long word doesn't widen the matrix of all."""
    m = lists.column("m").to_numpy()
    bounds = [0, *(np.flatnonzero(np.diff(m)) + 1), len(m)]
    for start, stop in zip(bounds, bounds[1:]):
        if stop > start:
            yield _near_words(lists.slice(start, stop - start))


def near_words(words: DataFrame) -> DataFrame:
    """For each word that has any: ``n_near`` near words, and the most frequent as ``form`` with ``form_n``.

    Of equally frequent ones, the first in code-point order is taken.
    """

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting, cells = [], 0
        for batch in batches:
            if batch.num_rows == 0:
                continue
            waiting.append(batch)
            cells += batch.num_rows * int(batch.column("m").to_numpy().max())
            if cells < LISTED:
                continue
            # The last list may go on in the next batch.
            rows = pa.Table.from_batches(waiting)
            keys = np.column_stack([rows.column(c).to_numpy() for c in ("m", "block", "around")])
            whole = int(np.flatnonzero((keys != keys[-1]).any(axis=1))[-1]) + 1 if (keys != keys[-1]).any() else 0
            yield from _search_by_length(rows.slice(0, whole))
            waiting, cells = rows.slice(whole).to_batches(), (len(keys) - whole) * int(keys[-1, 0])
        if waiting:
            yield from _search_by_length(pa.Table.from_batches(waiting))

    lists = _on_lists(words.where(F.col("word").isNotNull())).repartition("m", "block", "around")
    found = lists.sortWithinPartitions("m", "block", "around", "word").mapInArrow(
        search, "word string, n_near long, minus_n long, form string"
    )
    best = found.groupBy("word").agg(F.sum("n_near").alias("n_near"), F.min(F.struct("minus_n", "form")).alias("best"))
    return best.select("word", "n_near", F.col("best.form").alias("form"), (-F.col("best.minus_n")).alias("form_n"))


def _roots(forms: DataFrame) -> DataFrame:
    """``word`` and ``root``, the last form that forms lead to, for all words that have a form.

    Each round doubles the steps taken. A form is ``RATIO`` times as frequent as
    its word, so chains are short and a few rounds do.
    """
    spark = forms.sparkSession
    roots = materialize(spark, forms.select("word", F.col("form").alias("root")), "roots")
    while True:
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        ahead = roots.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved"))
        ahead = materialize(spark, ahead, "roots")
        roots = ahead.drop("moved")
        if ahead.where("moved").isEmpty():
            return roots


def group_variants(words: DataFrame) -> DataFrame:
    """Adds ``n_near``, ``form`` and ``form_n`` (NULL for words without a form) and ``root`` to ``word`` and ``n``."""
    spark = words.sparkSession
    words = materialize(spark, words.select("word", "n"), "words")
    near = words.join(near_words(words), "word", "left")
    is_form = F.col("form_n") >= RATIO * F.col("n")
    forms = near.select(
        "word",
        "n",
        F.coalesce("n_near", F.lit(0).cast("long")).alias("n_near"),
        F.when(is_form, F.col("form")).alias("form"),
        F.when(is_form, F.col("form_n")).alias("form_n"),
    )
    forms = materialize(spark, forms, "forms")
    roots = _roots(forms.where(F.col("form").isNotNull()))
    return forms.join(roots, "word", "left").withColumn("root", F.coalesce("root", "word"))
