"""A language model of word pairs with Kneser-Ney smoothing, for corpora of any size.

The model predicts each word of a text from the word before it. It counts in how
many texts a pair stands, and takes one off: what is left is what the *other*
texts say, so no text makes itself look likely. What is taken off goes to the
lower order, where a word is as likely as it follows many different words.

Pairs grow with the corpus, so no task and not the driver ever holds them all.
Each chunk of texts is turned into sorted arrays of pairs, one for each of
``PARTS`` parts of the hashes. All arrays of a part meet in one task, which adds
up their counts. Only the numbers on single words go to all tasks; words are known
by ``WORD_BITS`` bits of their hash, which bounds these.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlens.llm.batches import pieces, plain_text
from orderlens.session import materialize

WORD_BITS = 19
_RANGE_BITS = 2 * WORD_BITS - 32  # the rest of a pair fits in 32 bits
RANGES = 1 << _RANGE_BITS
#: Each range is cut further by its highest bits, so that what meets in one task stays small.
PARTS = RANGES << 4
_WORDS = 1 << WORD_BITS
#: Bytes and number of texts whose pairs are stored together.
CHUNK_BYTES = 16 << 20
CHUNK_TEXTS = 1 << 16

_BLOCK = "part int, chunk long, texts binary, n_texts int, pairs binary, sizes binary, owners binary"


def _split(context: np.ndarray, word: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The part of its range that a pair is in, and its number there. The pairs of a frequent word share all ranges evenly."""
    pair = context << (WORD_BITS - _RANGE_BITS) | word >> _RANGE_BITS
    return pair >> 28 << _RANGE_BITS | (context ^ word) & (RANGES - 1), pair


def _words(part: np.ndarray | int, pairs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The two words of each pair of a part."""
    pairs = pairs.astype(np.int64)
    context = pairs >> (WORD_BITS - _RANGE_BITS)
    high = pairs & ((1 << (WORD_BITS - _RANGE_BITS)) - 1)
    return context, high << _RANGE_BITS | (context ^ part) & (RANGES - 1)


def _text_pairs(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Part and number of each text's distinct word pairs in one integer, sorted, and the text each stands in."""
    import xxhash

    split = pc.ascii_split_whitespace(texts)
    words = split.flatten()
    real = pc.greater(pc.binary_length(words), 0)
    text = pc.list_parent_indices(split).filter(real).to_numpy().astype(np.int64)
    words = words.filter(real).dictionary_encode()
    known = np.fromiter((xxhash.xxh64_intdigest(w) % _WORDS for w in words.dictionary.to_pylist()), np.int64, len(words.dictionary))
    word = known[words.indices.to_numpy()]
    inside = text[1:] == text[:-1]
    part, pair = _split(word[:-1][inside], word[1:][inside])
    key, owner = part << 32 | pair, text[1:][inside]
    order = np.lexsort((owner, key))
    key, owner = key[order], owner[order]
    first = np.ones(len(key), bool)
    first[1:] = (key[1:] != key[:-1]) | (owner[1:] != owner[:-1])
    return key[first], owner[first]


def _pack(values: np.ndarray) -> bytes:
    """All lowest bytes first, then all second ones and so on: the higher ones are mostly zero and compress well."""
    return values.view(np.uint8).reshape(len(values), values.itemsize).T.tobytes()


def _unpack(column: pa.Array | pa.ChunkedArray, kind: type) -> list[np.ndarray]:
    size = np.dtype(kind).itemsize
    return [np.frombuffer(v.as_buffer(), np.uint8).reshape(size, -1).T.copy().view(kind).ravel() for v in column]


def _pairs(column: pa.Array | pa.ChunkedArray) -> list[np.ndarray]:
    """Sorted pairs, of which the distances are stored."""
    return [np.cumsum(steps, dtype=np.uint32) for steps in _unpack(column, np.uint32)]


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row of sorted arrays for each chunk of texts and part."""
    names = [field.split()[0] for field in _BLOCK.split(", ")]
    chunk = TaskContext.get().partitionId() << 32
    for batch in batches:
        for piece in pieces(batch, "text", CHUNK_BYTES):
            for start in range(0, piece.num_rows, CHUNK_TEXTS):
                some = piece.slice(start, CHUNK_TEXTS)
                key, owner = _text_pairs(plain_text(some.column(0)))
                starts = np.flatnonzero(np.diff(key, prepend=-1))
                sizes, pairs = np.diff(starts, append=len(key)).astype(np.uint32), key[starts]
                ids = np.stack([some.column(1).to_numpy(), np.bincount(owner, minlength=some.num_rows)]).tobytes()
                rows = []
                cuts = np.searchsorted(pairs, np.arange(PARTS + 1) << 32)
                ends = np.append(starts, len(key))[cuts]
                for part in range(PARTS):
                    here = slice(cuts[part], cuts[part + 1])
                    # Which texts these are stands in one of the chunk's rows.
                    rows.append((
                        part, chunk, ids if part == chunk % PARTS else None, some.num_rows,
                        _pack(np.diff(pairs[here], prepend=part << 32).astype(np.uint32)),
                        _pack(sizes[here]), _pack(owner[ends[part] : ends[part + 1]].astype(np.uint16)),
                    ))
                types = [pa.int32(), pa.int64(), pa.binary(), pa.int32(), pa.binary(), pa.binary(), pa.binary()]
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names=names)
                chunk += 1


def _count(blocks: pa.Table) -> pa.Table:
    """Adds in how many texts of the corpus each pair stands, and marks where it comes first."""
    pairs = _pairs(blocks["pairs"])
    sizes = np.concatenate(_unpack(blocks["sizes"], np.uint32))
    _, first, which = np.unique(np.concatenate(pairs), return_index=True, return_inverse=True)
    counts = np.bincount(which, sizes).astype(np.uint32)[which] if len(which) else sizes
    new = np.zeros(len(sizes), bool)
    new[first] = True
    cuts = np.cumsum([len(p) for p in pairs])[:-1]
    for name, values in (("counts", counts), ("new", new)):
        blocks = blocks.append_column(name, pa.array([_pack(part) for part in np.split(values, cuts)], pa.binary()))
    return blocks


def _tally(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each word: different words after it, texts of its pairs, different words before it."""
    total = np.zeros((3, _WORDS), np.int64)
    for batch in batches:
        found = []
        for part, pairs, counts, new in zip(
            batch["part"].to_pylist(), _pairs(batch["pairs"]), _unpack(batch["counts"], np.uint32), _unpack(batch["new"], bool)
        ):
            found.append((*_words(part, pairs[new]), counts[new]))
        if found:
            context, word, counts = (np.concatenate(column) for column in zip(*found))
            total[0] += np.bincount(context, minlength=_WORDS)
            total[1] += np.bincount(context, counts, _WORDS).astype(np.int64)
            total[2] += np.bincount(word, minlength=_WORDS)
    seen = np.flatnonzero(total.any(axis=0))
    yield pa.RecordBatch.from_arrays(
        [pa.array(seen.astype(np.int32)), *(pa.array(row[seen]) for row in total)], names=["word", "followers", "texts", "contexts"]
    )


@dataclass(frozen=True)
class WordModel:
    """How likely each word is by itself, and the weight of that after each word; pairs bring their own counts."""

    single: np.ndarray
    texts: np.ndarray
    weight: np.ndarray

    @classmethod
    def fit(cls, word: np.ndarray, followers: np.ndarray, texts: np.ndarray, contexts: np.ndarray) -> WordModel:
        full = np.zeros((3, _WORDS))
        full[:, word] = followers, texts, contexts
        known, total = np.count_nonzero(full[2]), max(1, full[2].sum())
        single = (np.maximum(full[2] - 1, 0) + known / (known + 1)) / total
        texts = np.maximum(full[1], 1)
        return cls(single.astype(np.float32), texts.astype(np.float32), (full[0] / texts).astype(np.float32))

    def log_probabilities(self, part: int, pairs: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Of each pair's second word: after the first one, and by itself."""
        context, word = _words(part, pairs)
        alone = self.single[word]
        return np.log((counts - 1.0) / self.texts[context] + self.weight[context] * alone), np.log(alone)


def fit_language_model(docs: DataFrame, text: str = "text") -> tuple[DataFrame, WordModel]:
    """Counts the word pairs of all texts; returns them, stored by part, and the numbers on single words."""
    texts = docs.select(F.coalesce(F.col(text), F.lit("")).alias("text"), text_id(text).alias("id"))
    counted = texts.mapInArrow(_cut, _BLOCK).groupBy("part").applyInArrow(_count, f"{_BLOCK}, counts binary, new binary")
    counted = materialize(docs.sparkSession, counted, "word-pairs", compression="zstd")
    words = counted.select("part", "pairs", "counts", "new").mapInArrow(_tally, "word int, followers long, texts long, contexts long")
    # At most one row for each of the 2^19 word hashes.
    table = words.groupBy("word").agg(*(F.sum(c).alias(c) for c in ("followers", "texts", "contexts"))).toArrow()
    return counted, WordModel.fit(*(table[c].to_numpy() for c in ("word", "followers", "texts", "contexts")))


def text_id(text: str) -> Column:
    """What tells different texts apart in the scores."""
    return F.xxhash64(F.coalesce(F.col(text), F.lit("")))


def score_texts(counted: DataFrame, model: WordModel) -> DataFrame:
    """``text_id``, ``log_perplexity`` and ``word_order`` of every different text with two words or more.

    ``log_perplexity`` is the mean negative log-probability of a word after the one
    before it, over the text's distinct pairs. ``word_order`` tells how much higher it would be
    if the model did not see the word before: about zero or less for words in random order.
    """
    shared = counted.sparkSession.sparkContext.broadcast(model)

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        ids: dict[int, bytes] = {}
        for batch in batches:
            numbers = [_unpack(batch[c], np.uint32) for c in ("counts", "sizes")]
            keys = (batch[c].to_pylist() for c in ("part", "chunk", "n_texts", "texts"))
            for part, chunk, n_texts, texts, pairs, counts, sizes, owners in zip(
                *keys, _pairs(batch["pairs"]), *numbers, _unpack(batch["owners"], np.uint16)
            ):
                after, alone = shared.value.log_probabilities(part, pairs, counts)
                total = sums.setdefault(chunk, np.zeros((2, n_texts)))
                total[0] -= np.bincount(owners, np.repeat(after, sizes), n_texts)
                total[1] += np.bincount(owners, np.repeat(after - alone, sizes), n_texts)
                if texts is not None:
                    ids[chunk] = texts
        yield pa.RecordBatch.from_arrays(
            [
                pa.array(list(sums), pa.int64()),
                pa.array([ids.get(chunk) for chunk in sums], pa.binary()),
                pa.array([total.astype(np.float32).tobytes() for total in sums.values()], pa.binary()),
            ],
            names=["chunk", "texts", "sums"],
        )

    def finish(parts: pa.Table) -> pa.Table:
        total = np.sum([np.frombuffer(v.as_buffer(), np.float32) for v in parts["sums"]], axis=0, dtype=np.float64).reshape(2, -1)
        ids, n = np.frombuffer(parts["texts"].drop_null()[0].as_buffer(), np.int64).reshape(2, -1)
        real = n > 0
        perplexity, order = total[:, real] / n[real]
        return pa.table({"text_id": ids[real], "log_perplexity": perplexity, "word_order": order})

    summed = counted.select("part", "chunk", "n_texts", "texts", "pairs", "counts", "sizes", "owners").mapInArrow(
        add_up, "chunk long, texts binary, sums binary"
    )
    scores = summed.groupBy("chunk").applyInArrow(finish, "text_id long, log_perplexity double, word_order double")
    # Equal texts have equal scores, but for the order in which they were summed.
    return scores.groupBy("text_id").agg(*(F.round(F.max(c), 4).alias(c) for c in ("log_perplexity", "word_order")))
