"""Finding benchmark items inside documents, also when some words were changed.

An item counts as found where a passage of a document can be turned into it by
changing, dropping or adding at most ``EDITS`` of its words. Comparing every
item with every passage is out of the question, so candidates come from hashing:

* **Random walk.** A reader starts at the first word of a window and takes a
  fixed number of steps. Each step notes the word it stands on, then stays or moves on by a
  coin flip that depends only on the step and the word. Two readers on similar
  passages soon stand on matching words again after an edit, so a small edit
  distance becomes a small number of differing notes.
* **Sampled notes.** A table's key joins a few steps' notes. Similar passages
  agree on the key of some table with high probability, others hardly ever.
* **Windows.** Document windows start every few words, and items are entered
  with every start that such a window can have inside them. Windows grow with
  the items, up to 64 words.
* **Check.** The word edit distance between the item and the passage around each
  candidate is computed exactly; nothing is reported on hashes alone.

Words are runs of letters and digits; case and punctuation do not count. Items
without words, and texts that are NULL or have none, match nothing. Repeated
documents are each reported. The items are taken in blocks of bounded size, and
each block is compared with all documents.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from orderlens.llm.batches import pieces, plain_text, text_bytes

#: Share of an item's words that may differ.
EDITS = 0.2
#: Independent walks, tables for each, and notes joined to a table's key.
WALKS, TABLES, NOTES = 4, 4, 5
LARGEST_WINDOW = 64
#: Items compared with the documents at a time.
BLOCK_ITEMS = 20_000

_RANDOM = np.random.default_rng(20)
_BYTE_CODES = _RANDOM.integers(1, 1 << 63, 256, np.uint64) | np.uint64(1)
_PLACE_CODES = _RANDOM.integers(1, 1 << 63, 64, np.uint64) | np.uint64(1)
_WALK_CODES = _RANDOM.integers(1, 1 << 63, WALKS, np.uint64) | np.uint64(1)
_JOIN = np.uint64(0x9E3779B97F4A7C15)  # 2^64 divided by the golden ratio

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_IN_WORD = np.array([b >= 128 or chr(b).isalnum() for b in range(256)])


def hash_words(raw: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A hash of every word of all texts, and the offsets of each text's words."""
    inside = _IN_WORD[raw]
    starts = inside.copy()
    starts[1:] &= ~inside[:-1]
    cuts = offsets[:-1][offsets[:-1] < len(raw)]
    starts[cuts] = inside[cuts]
    first = np.flatnonzero(starts[inside])  # among the bytes of words
    if not len(first):
        return np.zeros(0, np.uint64), np.zeros(len(offsets), np.int64)
    letters = _LOWER[raw[inside]]
    place = np.arange(len(letters)) - np.repeat(first, np.diff(np.append(first, len(letters))))
    hashes = np.add.reduceat(_BYTE_CODES[letters] * _PLACE_CODES[place & 63], first)
    return hashes ^ hashes >> np.uint64(32), np.concatenate([[0], np.cumsum(starts)])[offsets]


def window_size(words: int) -> int:
    """The window for items of so many words: the power of two not above it, up to the largest."""
    return min(LARGEST_WINDOW, 1 << max(0, words.bit_length() - 1))


def _steps(size: int, walk: int) -> np.ndarray:
    """Which steps each table of a walk joins."""
    random = np.random.default_rng([size, walk])
    return np.array([random.choice(size, min(NOTES, size), replace=False) for _ in range(TABLES)])


def walk_keys(words: np.ndarray, starts: np.ndarray, size: int, walk: int) -> np.ndarray:
    """The keys, one per table, of the walk from each start."""
    coins = words * _WALK_CODES[walk]
    coins ^= coins >> np.uint64(29)
    coins *= _JOIN
    chosen = _steps(size, walk)
    keys = np.full((TABLES, len(starts)), walk, np.uint64)
    at, last = starts.copy(), len(words) - 1
    for step in range(int(chosen.max()) + 1):
        for table in np.flatnonzero((chosen == step).any(axis=1)):
            keys[table] = (keys[table] + words[at]) * _JOIN
        at += (coins[at] >> np.uint64(step) & np.uint64(1)).astype(at.dtype)
        np.minimum(at, last, out=at)
    return keys


def edit_distances(items: list[np.ndarray], passages: list[np.ndarray]) -> np.ndarray:
    """For each pair, the fewest word edits that turn some part of the passage into the item."""
    wide = max(map(len, passages)) + 1
    text = np.zeros((len(passages), wide - 1), np.uint64)
    for row, passage in enumerate(passages):
        text[row, : len(passage)] = passage
    steps = np.arange(wide, dtype=np.int32)
    beyond = np.array([len(p) for p in passages])[:, None] < steps
    best = np.where(beyond, 1 << 20, 0).astype(np.int32)
    lengths = np.array([len(i) for i in items])
    result = np.zeros(len(items), np.int64)
    for row in range(lengths.max()):
        word = np.array([i[row] if row < len(i) else 0 for i in items], np.uint64)
        after = best + 1
        np.minimum(after[:, 1:], best[:, :-1] + (text != word[:, None]), out=after[:, 1:])
        after = np.minimum.accumulate(after - steps, axis=1) + steps  # words of the passage left out
        best = np.where(beyond, 1 << 20, after)
        done = lengths == row + 1
        result[done] = best[done].min(axis=1)
    return result


@dataclass(frozen=True)
class ItemIndex:
    """Items' words, and for each window size and walk the sorted keys of all their starts."""

    ids: pa.Array
    words: list[np.ndarray]
    tables: dict[int, list[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]]

    @classmethod
    def build(cls, ids: pa.Array, texts: list[str | None]) -> ItemIndex:
        hashed = [hash_words(np.frombuffer((t or "").encode(), np.uint8), np.array([0]))[0] for t in texts]
        tables = {}
        for size in sorted({window_size(len(w)) for w in hashed if len(w)}):
            members = [i for i, w in enumerate(hashed) if len(w) and window_size(len(w)) == size]
            tables[size] = []
            for walk in range(WALKS):
                keys, owner, begin = [], [], []
                for i in members:
                    starts = np.arange(len(hashed[i]) - (3 * size + 3) // 4 + 1)
                    keys.append(walk_keys(hashed[i], starts, size, walk))
                    owner.append(np.full(len(starts), i))
                    begin.append(starts)
                flat = np.concatenate(keys, axis=1)
                for table in range(TABLES):
                    order = np.argsort(flat[table])
                    sorted_keys = flat[table][order]
                    known = np.zeros(1 << 20, bool)
                    known[sorted_keys >> np.uint64(44)] = True
                    tables[size].append((sorted_keys, np.concatenate(owner)[order], np.concatenate(begin)[order], np.packbits(known)))
        return cls(ids, hashed, tables)

    def candidates(self, words: np.ndarray) -> np.ndarray:
        """Distinct (item, first word) pairs where an item may start among the words."""
        found = [np.zeros((0, 2), np.int64)]
        for size, tables in self.tables.items():
            starts = np.arange(0, len(words), max(1, size // 4))
            for walk in range(WALKS):
                keys = walk_keys(words, starts, size, walk)
                for table in range(TABLES):
                    known_keys, owner, begin, known = tables[walk * TABLES + table]
                    maybe = np.flatnonzero(np.unpackbits(known)[keys[table] >> np.uint64(44)])
                    low = np.searchsorted(known_keys, keys[table][maybe], "left")
                    count = np.searchsorted(known_keys, keys[table][maybe], "right") - low
                    at = np.repeat(low - np.cumsum(count) + count, count) + np.arange(count.sum())
                    found.append(np.stack([owner[at], np.repeat(starts[maybe], count) - begin[at]], axis=1))
        return np.unique(np.concatenate(found), axis=0)

    def matches(self, words: np.ndarray, offsets: np.ndarray) -> list[tuple[int, int, int]]:
        """(text, item, edits) for every item found in a text, with the fewest edits seen."""
        if not len(words):
            return []
        best: dict[tuple[int, int], int] = {}
        pairs = self.candidates(words)
        for begin in range(0, len(pairs), 4096):
            part = []
            for item, start in pairs[begin : begin + 4096].tolist():
                size = len(self.words[item])
                slack = int(EDITS * size) + 1
                middle = min(max(start + size // 2, 0), len(words) - 1)
                text = int(np.searchsorted(offsets, middle, "right")) - 1
                low, high = max(offsets[text], start - slack), min(offsets[text + 1], start + size + slack)
                if high - low >= size - slack + 1:
                    part.append((text, item, words[low:high]))
            if part:
                edits = edit_distances([self.words[i] for _, i, _ in part], [p for _, _, p in part])
                for (text, item, _), n in zip(part, edits.tolist()):
                    if n <= int(EDITS * len(self.words[item])):
                        best[text, item] = min(n, best.get((text, item), n))
        return [(text, item, n) for (text, item), n in sorted(best.items())]


def _find_block(docs: DataFrame, index: ItemIndex, id_column: str, text: str, schema: T.StructType) -> DataFrame:
    shared = docs.sparkSession.sparkContext.broadcast(index)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in pieces(batch, text):
                found = shared.value.matches(*hash_words(*text_bytes(plain_text(piece.column(text)))))
                rows = piece.column(id_column).take(pa.array([t for t, _, _ in found], pa.int64()))
                items = shared.value.ids.take(pa.array([i for _, i, _ in found], pa.int64()))
                yield pa.RecordBatch.from_arrays([rows, items, pa.array([n for _, _, n in found], pa.int32())], names=schema.names)

    return docs.select(id_column, text).mapInArrow(run, schema)


def find_items(
    docs: DataFrame, benchmark: DataFrame, id_column: str = "doc_id", item_column: str = "item_id", text: str = "text"
) -> DataFrame:
    """One row for each document and benchmark item found in it, with the number of ``edits``."""
    schema = T.StructType([docs.schema[id_column], benchmark.schema[item_column], T.StructField("edits", T.IntegerType())])
    items = benchmark.select(item_column, text)
    blocks = max(1, -(-items.count() // BLOCK_ITEMS))
    found = []
    for block in range(blocks):
        rows = items.where(F.pmod(F.xxhash64(item_column, text), F.lit(blocks)) == block).toArrow()
        index = ItemIndex.build(rows[item_column].combine_chunks(), rows[text].to_pylist())
        found.append(_find_block(docs, index, id_column, text, schema))
    return reduce(DataFrame.union, found)


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, id_column: str = "doc_id") -> DataFrame:
    """The documents in which no benchmark item was found."""
    return docs.join(find_items(docs, benchmark, id_column).select(id_column).distinct(), id_column, "left_anti")
