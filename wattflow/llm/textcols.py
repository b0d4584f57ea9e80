"""Words and word hashes of whole Arrow text columns, computed with numpy.

A column of strings is one buffer of UTF-8 bytes plus row offsets.  Splitting
and hashing that buffer at once costs a few nanoseconds a byte, against about
a hundred for a Python loop over words.  All separators used here are ASCII,
so byte positions never cut a character.

Equal words have equal 64-bit hashes; unequal words collide with a chance of
about 2**-60 a pair.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from wattflow.session import ship_package

# Bytes of text handled at once: keeps the working arrays of a task near 50 MB.
CHUNK_BYTES = 1_000_000

_rng = np.random.default_rng(20240229)
_BYTE_CODE = _rng.integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_MASK = 2**64 - 1
_BASES = {"byte": 0x9E3779B97F4A7C15 | 3, "word": 0xD6E8FEB86659FD93}


def separator_table(*ranges: tuple[int, int]) -> np.ndarray:
    """Lookup table of 256 booleans, true for bytes inside the given ranges."""
    table = np.zeros(256, dtype=bool)
    for low, high in ranges:
        table[low:high + 1] = True
    return table


# Blanks as in the class [\x20\x09-\x0D].
BLANKS = separator_table((0x20, 0x20), (0x09, 0x0D))
# Everything that is no ASCII letter, digit or character beyond ASCII, once A-Z is lower-cased.
PUNCTUATION = separator_table((0x00, 0x2F), (0x3A, 0x60), (0x7B, 0x7F))
NEWLINE = separator_table((0x0A, 0x0A))
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (one-to-one)."""
    x = x ^ (x >> np.uint64(32))
    x = x * np.uint64(0xD6E8FEB86659FD93)
    x = x ^ (x >> np.uint64(32))
    x = x * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


class _Powers:
    """Powers of an odd base and of its inverse modulo 2**64, grown on demand."""

    def __init__(self, base: int):
        self.base, self.inverse = base, pow(base, -1, 2**64)
        self.up = self.down = np.ones(1, dtype=np.uint64)

    def upto(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(self.up) <= n:
            size = max(n + n // 8, 1024) + 1
            steps = np.full(size, self.base, dtype=np.uint64)
            steps[0] = 1
            self.up = np.cumprod(steps, dtype=np.uint64)
            steps[1:] = self.inverse
            self.down = np.cumprod(steps, dtype=np.uint64)
        return self.up, self.down


_POWERS = {name: _Powers(base) for name, base in _BASES.items()}


def span_hashes(codes: np.ndarray, starts: np.ndarray, ends: np.ndarray, kind: str) -> np.ndarray:
    """Hash of ``codes[start:end]`` for each span, from one running polynomial sum."""
    up, down = _POWERS[kind].upto(len(codes))
    total = np.zeros(len(codes) + 1, dtype=np.uint64)
    np.cumsum(codes * up[:len(codes)], out=total[1:])
    return mix((total[ends] - total[starts]) * down[starts])


@dataclass
class Words:
    """The words of some rows: byte spans, the row of each, and each row's range of words."""

    data: np.ndarray      # bytes of all rows
    rows: np.ndarray      # byte offset of each row, one more than rows
    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray     # index of each row's first word, one more than rows

    @property
    def n_rows(self) -> int:
        return len(self.rows) - 1

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    def row_of(self) -> np.ndarray:
        return np.repeat(np.arange(self.n_rows), self.counts)

    def hashes(self) -> np.ndarray:
        return span_hashes(_BYTE_CODE[self.data], self.starts, self.ends, "byte")

    def text(self, i: int) -> str:
        return self.data[self.starts[i]:self.ends[i]].tobytes().decode("utf-8", "replace")


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Bytes and row offsets of a string column; null counts as empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    if column.null_count:
        column = pc.fill_null(column, "")
    wide = pa.types.is_large_string(column.type)
    offsets = np.frombuffer(column.buffers()[1], dtype=np.int64 if wide else np.int32,
                            count=len(column) + 1 + column.offset)[column.offset:].astype(np.int64)
    body = column.buffers()[2]
    data = np.frombuffer(body, dtype=np.uint8) if body is not None else np.zeros(0, np.uint8)
    return data[offsets[0]:offsets[-1]], offsets - offsets[0]


def split_rows(data: np.ndarray, rows: np.ndarray, separators: np.ndarray) -> Words:
    """Runs of bytes that are no separators; a run never crosses into the next row."""
    inside = ~separators[data]
    before = np.zeros(len(data) + 1, dtype=bool)
    before[1:] = inside
    before[rows] = False
    starts = np.flatnonzero(inside & ~before[:-1])
    after = np.zeros(len(data) + 1, dtype=bool)
    after[:-1] = inside
    after[rows] = False
    ends = np.flatnonzero(inside & ~after[1:]) + 1
    return Words(data, rows, starts, ends, np.searchsorted(starts, rows))


def words_of(column: pa.Array, separators: np.ndarray = BLANKS, lower: bool = False) -> Words:
    data, rows = text_bytes(column)
    return split_rows(_LOWER[data] if lower else data, rows, separators)


def window_hashes(hashes: np.ndarray, first: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash of each ``size`` consecutive words of one row, and the index of its first word."""
    n = len(hashes) - size + 1
    if n <= 0:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    valid = np.ones(n, dtype=bool)
    for back in range(1, size):                   # windows that would cross the end of a row
        cut = first[1:-1] - back
        valid[cut[(cut >= 0) & (cut < n)]] = False
    # A row shorter than the window is crossed by windows that start before it, too.
    starts = np.flatnonzero(valid)
    return span_hashes(hashes, starts, starts + size, "word"), starts


def row_slices(column: pa.Array, chunk_bytes: int = CHUNK_BYTES) -> Iterator[tuple[int, int]]:
    """Ranges of rows holding about ``chunk_bytes`` of text each, one row at least."""
    _, rows = text_bytes(column)
    start = 0
    while start < len(column):
        stop = int(np.searchsorted(rows, rows[start] + chunk_bytes, side="right")) - 1
        stop = min(max(stop, start + 1), len(column))
        yield start, stop
        start = stop


def map_text(df: DataFrame, function: Callable[[pa.RecordBatch], pa.RecordBatch | None],
             schema: str, text: str = "text") -> DataFrame:
    """Apply ``function`` to small record batches of ``df``, cut by the size of column ``text``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                for start, stop in row_slices(batch.column(text)):
                    out = function(batch.slice(start, stop - start))
                    if out is not None and out.num_rows:
                        yield out

    ship_package(df.sparkSession)
    return df.mapInArrow(run, schema)


def binary_column(values: np.ndarray, offsets: np.ndarray, kind: pa.DataType) -> pa.ListArray:
    """List column whose row ``i`` is ``values[offsets[i]:offsets[i + 1]]``."""
    return pa.ListArray.from_arrays(pa.array(offsets.astype(np.int32)), pa.array(values, type=kind))


def list_values(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Values and row offsets of a list column; null counts as empty."""
    lengths = pc.fill_null(pc.list_value_length(column), 0).to_numpy(zero_copy_only=False)
    offsets = np.concatenate([[0], np.cumsum(lengths)]).astype(np.int64)
    return column.flatten().to_numpy(zero_copy_only=False), offsets
