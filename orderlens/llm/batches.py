"""Running a function over whole texts, one Arrow batch at a time.

The text operators that need Python work on columns of a batch at once. They
share the rules kept here: a batch is cut into pieces of bounded size, so very
long texts do not pile up in a worker; NULL counts as an empty text; all other
columns pass through untouched, and a computed column replaces an input column
of the same name.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.types import StructField, StructType

#: Bytes of text handled at once. A single longer text forms a piece of its own.
PIECE_BYTES = 2 << 20

Compute = Callable[[pa.Array], list]


def pieces(batch: pa.RecordBatch, text: str, limit: int = PIECE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cuts a batch so that each piece holds at most ``limit`` bytes of text, or one row."""
    if batch.num_rows == 0:
        return
    sizes = pc.binary_length(batch.column(text)).fill_null(0).to_numpy(zero_copy_only=False)
    ends = np.cumsum(sizes)
    start = 0
    while start < batch.num_rows:
        before = ends[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(ends, before + limit, side="right")))
        yield batch.slice(start, stop - start)
        start = stop


def plain_text(column: pa.Array) -> pa.Array:
    """The text column without NULLs, as a fresh array that starts at offset 0."""
    return pa.concat_arrays([column.cast(pa.string()).fill_null("")])


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All texts' UTF-8 bytes in one array, and the offsets where each text starts and ends."""
    if len(texts) == 0:
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = texts.buffers()
    starts = np.frombuffer(offsets, np.int32, len(texts) + 1, offset=4 * texts.offset).astype(np.int64)
    raw = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return raw[starts[0] : starts[-1]], starts - starts[0]


def add_columns(
    df: DataFrame,
    prepare: Callable[[], Compute],
    fields: list[StructField],
    text: str = "text",
    keep: Iterable[str] | None = None,
) -> DataFrame:
    """Appends columns computed from the whole texts of ``df``.

    ``prepare`` runs once per task (to load a model, say) and returns the
    function that turns an array of texts into one array per field. ``keep``
    names the input columns to return, all by default.
    """
    new = [f.name for f in fields]
    kept = [n for n in (df.columns if keep is None else keep) if n not in new]
    schema = StructType([df.schema[n] for n in kept] + fields)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compute = None
        for batch in batches:
            for piece in pieces(batch, text):
                compute = compute or prepare()
                columns = [piece.column(n) for n in kept] + compute(plain_text(piece.column(text)))
                yield pa.RecordBatch.from_arrays(
                    [c if isinstance(c, pa.Array) else pa.array(c) for c in columns], names=kept + new
                )
        # Workers live on after a task; what it has freed must not stay with them.
        del compute
        pa.default_memory_pool().release_unused()

    return df.select(*dict.fromkeys([*kept, text])).mapInArrow(run, schema)
