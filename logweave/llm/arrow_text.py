"""Whole texts as byte arrays: word hashes for many documents at once.

Spark hands tasks Arrow batches whose text column is one run of UTF-8 bytes.
The functions here work on that run with numpy, a few megabytes at a time, so
no Python object is made per word and memory stays bounded for any text length.
"""

from __future__ import annotations

import ctypes
from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

# Bytes of text handled at once; a longer single text is handled alone.
SLICE_BYTES = 4_000_000

# The ASCII white space that ends a word: space and tab to carriage return.
SPACE_BYTES = (0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D)

_BASE = 0x9E3779B97F4A7C15 | 1
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)
_BLOCK = 1 << 18


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, dtype=np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


_UP, _DOWN = _powers(_BASE, _BLOCK + 1), _powers(_BASE_INVERSE, _BLOCK + 1)


def mixed(x: np.ndarray) -> np.ndarray:
    """64-bit hashes spread evenly (the finaliser of SplitMix64)."""
    x = x.astype(np.uint64, copy=True)
    x ^= x >> np.uint64(30)
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


_C = ctypes.CDLL(None)


def release_memory() -> None:
    """Give freed memory back to the system.

    Spark's Python workers live on after a task, and left alone they keep as much
    as they ever needed at once.
    """
    pa.default_memory_pool().release_unused()
    if trim := getattr(_C, "malloc_trim", None):
        trim(0)


def text_slices(batch: pa.RecordBatch, column: str, max_bytes: int = SLICE_BYTES) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """(first row, end row, bytes, offsets) for runs of rows; null texts count as empty."""
    col = batch.column(batch.schema.get_field_index(column)).cast(pa.large_string())
    if col.null_count:
        col = col.fill_null("")
    n = len(col)
    if not n:
        return
    offsets = np.frombuffer(col.buffers()[1], dtype=np.int64)[col.offset : col.offset + n + 1]
    data = np.frombuffer(col.buffers()[2], dtype=np.uint8) if offsets[-1] else np.zeros(0, np.uint8)
    row = 0
    while row < n:
        end = max(row + 1, int(np.searchsorted(offsets, offsets[row] + max_bytes, side="right")) - 1)
        yield row, end, data[offsets[row] : offsets[end]], offsets[row : end + 1] - offsets[row]
        row = end
    release_memory()


def with_text_columns(
    docs: DataFrame, keep: Sequence[str], new: str, read: Callable[[pa.RecordBatch, np.ndarray, np.ndarray], list], max_bytes: int = SLICE_BYTES
) -> DataFrame:
    """The columns ``keep`` of ``docs`` and the columns ``new``, a schema, that ``read`` makes from whole texts.

    ``read`` gets rows, their text bytes and offsets, and returns a list of values
    for each new column. A new column takes the place of one with its name.
    """
    fields = StructType.fromDDL(new)
    kept = [c for c in keep if c not in fields.names]
    schema = StructType([docs.schema[c] for c in kept] + fields.fields)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, end, data, offsets in text_slices(batch, "text", max_bytes):
                rows = batch.slice(row, end - row)
                made = [pa.array(x) for x in read(rows, data, offsets)]
                yield pa.RecordBatch.from_arrays([rows.column(rows.schema.get_field_index(c)) for c in kept] + made, kept + fields.names)

    return docs.select(*dict.fromkeys([*kept, "text"])).mapInArrow(run, schema)


def lower_ascii(data: np.ndarray) -> np.ndarray:
    """A to Z in lower case; every other byte as it is."""
    return data + (((data >= 65) & (data <= 90)).astype(np.uint8) << 5)


def word_starts(classes: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of runs of one non-zero class; a run never crosses a document."""
    if not len(classes):
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    change = np.empty(len(classes) + 1, bool)
    change[0] = change[-1] = True
    np.not_equal(classes[1:], classes[:-1], out=change[1:-1])
    change[offsets] = True
    edges = np.flatnonzero(change)
    inside = classes[edges[:-1]] != 0
    return edges[:-1][inside], edges[1:][inside]


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """One 64-bit hash per span of bytes, by differences of running polynomial sums."""
    out = np.zeros(len(starts), np.uint64)
    i = 0
    while i < len(starts):
        base = int(starts[i])
        j = int(np.searchsorted(ends, base + _BLOCK, side="right"))
        if j <= i:  # one span longer than a block: sum it piece by piece
            total, factor = 0, 1
            for at in range(base, int(ends[i]), _BLOCK):
                piece = data[at : min(at + _BLOCK, int(ends[i]))].astype(np.uint64) + np.uint64(1)
                total = (total + factor * int((piece * _UP[: len(piece)]).sum(dtype=np.uint64))) % (1 << 64)
                factor = factor * pow(_BASE, _BLOCK, 1 << 64) % (1 << 64)
            out[i] = total
            i += 1
            continue
        piece = data[base : int(ends[j - 1])].astype(np.uint64) + np.uint64(1)
        sums = np.zeros(len(piece) + 1, np.uint64)
        np.cumsum(piece * _UP[: len(piece)], out=sums[1:])
        a, b = starts[i:j] - base, ends[i:j] - base
        out[i:j] = (sums[b] - sums[a]) * _DOWN[a]
        i = j
    return mixed(out + (ends - starts).astype(np.uint64))


_IS_WORD = np.ones(256, np.uint8)
_IS_WORD[list(SPACE_BYTES)] = 0


def words(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the words between ASCII white space, and each document's first word in them.

    The second array has one more element than there are documents: document
    ``d`` has words ``first[d]`` up to ``first[d + 1]``.
    """
    starts, ends = word_starts(_IS_WORD[data], offsets)
    return span_hashes(data, starts, ends), np.searchsorted(starts, offsets)
