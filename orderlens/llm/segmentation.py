"""Encoding texts into the pieces of a SentencePiece vocabulary, and decoding them.

In a vocabulary whose pieces never continue across a word's leading white-space
marker, a text's pieces are those of its marked words one after another. Words
repeat far more often than they are new, so each task keeps a table of the
distinct marked words it has met, segments every one of them once, and puts the
ids of a text together from the table by position.

A NULL text counts as empty; an empty text has no ids and decodes to an empty
text. Repeated rows are encoded alike. All other columns pass through.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from orderlens.llm.batches import add_columns

MARKER = "▁"

#: A marked word: the blanks before it and all that follows up to the next blank.
_MARKED_WORD = re.compile(f"[ {MARKER}]+[^ {MARKER}]*")

#: Distinct words, and characters of them, that a task remembers before it starts a new table; bounds its memory.
TABLE_WORDS = 200_000
TABLE_CHARACTERS = 1 << 24

#: Texts decoded at a time; the library takes lists, which need far more memory than arrays.
DECODED_TEXTS = 200


def _load(model: bytes):
    import sentencepiece

    return sentencepiece.SentencePieceProcessor(model_proto=model)


def _check_boundaries(processor) -> None:
    crossing = [
        piece
        for piece in map(processor.id_to_piece, range(processor.get_piece_size()))
        if MARKER in piece.lstrip(MARKER)
    ]
    if crossing:
        raise ValueError(f"pieces continue across white space, so words cannot be encoded apart: {crossing[:3]}")


def marked_words(texts: pa.Array) -> pa.Array:
    """Each text's marked words in order, without their first marker.

    The lone blank at a text's end comes out as an empty word.
    """
    texts = pc.if_else(pc.equal(texts, ""), None, texts)
    if pc.any(pc.match_substring_regex(texts, f"^ |  | $|{MARKER}")).as_py():
        split = [[w[1:] for w in _MARKED_WORD.findall(" " + x)] if x else [] for x in texts.to_pylist()]
        return pa.array(split, pa.list_(pa.string()))
    return pc.split_pattern(texts, " ")


class WordTable:
    """Ids of each distinct marked word met so far, segmented once."""

    def __init__(self, processor) -> None:
        self._processor = processor
        self._start()

    def _start(self) -> None:
        # The library gives an empty text no ids; here an empty word is a lone marker.
        self._rows: dict[str, int] = {"": 0}
        self._ids = np.array([self._processor.piece_to_id(MARKER)], np.int32)
        self._sizes = np.array([1])
        self._characters = 0

    def _rows_of(self, words: list[str]) -> np.ndarray:
        """The table row of each distinct word, after segmenting those that are new."""
        if len(self._rows) > TABLE_WORDS or self._characters > TABLE_CHARACTERS:
            self._start()
        new = [w for w in words if w not in self._rows]
        self._characters += sum(map(len, new))
        self._rows.update(zip(new, range(len(self._rows), len(self._rows) + len(new))))
        ids = self._processor.encode(new, num_threads=1)
        self._ids = np.append(self._ids, np.fromiter(chain.from_iterable(ids), np.int32))
        self._sizes = np.append(self._sizes, np.fromiter(map(len, ids), np.int64, len(ids)))
        return np.fromiter(map(self._rows.__getitem__, words), np.int64, len(words))

    def encode(self, texts: pa.Array) -> pa.Array:
        split = marked_words(texts)
        coded = split.flatten().dictionary_encode()
        rows = self._rows_of(coded.dictionary.to_numpy(zero_copy_only=False).tolist())[coded.indices.to_numpy()]
        sizes = self._sizes[rows]
        ends = np.cumsum(sizes)
        # Where the ids of each word stand in the table, written out position by position.
        first = (np.cumsum(self._sizes) - self._sizes)[rows]
        at = np.arange(sizes.sum()) + np.repeat(first - (ends - sizes), sizes)
        words = np.cumsum(pc.fill_null(pc.list_value_length(split), 0).to_numpy(zero_copy_only=False))
        offsets = np.append(0, np.append(0, ends)[words]).astype(np.int32)
        return pa.ListArray.from_arrays(pa.array(offsets), pa.array(self._ids[at]))


def id_lists(ids: pa.ListArray, size: int) -> Iterator[list[list[int]]]:
    """The ids of ``size`` texts at a time as lists, made from arrays, as Arrow would box each id on its own."""
    values, ends = ids.values.to_numpy(), ids.offsets.to_numpy()
    for i in range(0, len(ids), size):
        yield [values[a:b].tolist() for a, b in pairwise(ends[i : i + size + 1])]


def read_model(path: str) -> bytes:
    """The vocabulary file's content (about half a megabyte); tasks receive it with their code."""
    with open(path, "rb") as file:
        model = file.read()
    _check_boundaries(_load(model))
    return model


def encode(df: DataFrame, model: bytes, text: str = "text", keep: list[str] | None = None) -> DataFrame:
    """Adds ``ids``, the piece ids of each whole text, without begin or end ids."""

    def prepare():
        table = WordTable(_load(model))
        return lambda texts: [table.encode(texts)]

    return add_columns(df, prepare, [T.StructField("ids", T.ArrayType(T.IntegerType()))], text, keep)


def encode_and_decode(df: DataFrame, model: bytes, text: str = "text", keep: list[str] | None = None) -> DataFrame:
    """Adds ``ids`` and ``decoded``, the text that the ids stand for."""

    def prepare():
        processor = _load(model)
        table = WordTable(processor)

        def compute(texts: pa.Array) -> list[pa.Array]:
            ids = table.encode(texts)
            parts = id_lists(ids, DECODED_TEXTS)
            decoded = chain.from_iterable(processor.decode(part, num_threads=1) for part in parts)
            return [ids, pa.array(decoded, pa.string())]

        return compute

    fields = [T.StructField("ids", T.ArrayType(T.IntegerType())), T.StructField("decoded", T.StringType())]
    return add_columns(df, prepare, fields, text, keep)


def vocabulary_path(folder: str | None = None) -> str:
    """The 32k-piece vocabulary in ``folder``, which defaults to the one TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
