"""Words, hashes and compact hash sets over Arrow text columns, vectorised with NumPy.

Used inside tasks: texts are read in place from Arrow's buffers, a few megabytes at a time, so
memory stays bounded whatever the batch size.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from loadcast.session import tune_for_long_rows

U64 = np.uint64
SLICE_BYTES = 4 << 20
STEP_BYTES = 1 << 20

# Separators of plain words: space, tab, line feed, vertical tab, form feed, carriage return.
NOT_SPACE = np.ones(256, bool)
NOT_SPACE[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = False
# Digits, lower-case letters and everything beyond ASCII.
LETTER_OR_DIGIT = np.zeros(256, bool)
LETTER_OR_DIGIT[0x30:0x3A] = LETTER_OR_DIGIT[0x61:0x7B] = LETTER_OR_DIGIT[0x80:] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[0x41:0x5B] += 32


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (the finaliser of SplitMix64)."""
    x = x ^ (x >> U64(30))
    x *= U64(0xBF58476D1CE4E5B9)
    x ^= x >> U64(27)
    x *= U64(0x94D049BB133111EB)
    x ^= x >> U64(31)
    return x


class Rolling:
    """Hashes of any stretch of a sequence of 64-bit values, from one running sum modulo 2^64."""

    def __init__(self, base: int):
        self.base, self.inverse = base, pow(base, -1, 1 << 64)
        self.up = self.down = np.ones(1, U64)

    def _grow(self, n: int) -> None:
        if len(self.up) < n:
            size = max(n, 1 << 16, min(2 * len(self.up), STEP_BYTES + (STEP_BYTES >> 2)))
            for name, b in (("up", self.base), ("down", self.inverse)):
                powers = np.full(size, U64(b))
                powers[0] = 1
                setattr(self, name, np.multiply.accumulate(powers))

    def spans(self, values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        self._grow(len(values) + 1)
        total = np.zeros(len(values) + 1, U64)
        np.cumsum(values * self.up[: len(values)], out=total[1:])
        return mix((total[ends] - total[starts]) * self.down[starts])

    def windows(self, values: np.ndarray, size: int) -> np.ndarray:
        """Hash of every ``size`` consecutive values."""
        n = len(values) - size + 1
        if n <= 0:
            return np.zeros(0, U64)
        self._grow(len(values) + 1)
        total = np.zeros(len(values) + 1, U64)
        np.cumsum(values * self.up[: len(values)], out=total[1:])
        return mix((total[size:] - total[:n]) * self.down[:n])


BYTE_VALUES = mix(np.arange(1, 257, dtype=U64) * U64(0x9E3779B97F4A7C15))
BYTES = Rolling(0x9E3779B97F4A7C15)
WORDS = Rolling(0xD6E8FEB86659FD95)
WORDS_AGAIN = Rolling(0xA0761D6478BD642D)


def text_slices(column: pa.Array, limit: int = SLICE_BYTES) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """(first row, end row, bytes, offsets of the rows in them); nulls are empty.

    A slice has at most ``limit`` bytes, or one longer text.
    """
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    if not len(column):
        return
    _, where, data = column.buffers()
    kind = np.int64 if pa.types.is_large_string(column.type) or pa.types.is_large_binary(column.type) else np.int32
    at = np.frombuffer(where, kind)[column.offset : column.offset + len(column) + 1].astype(np.int64)
    raw = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    first = 0
    while first < len(column):
        end = max(first + 1, int(np.searchsorted(at, at[first] + limit, "right")) - 1)
        yield first, end, raw[at[first] : at[end]], at[first : end + 1] - at[first]
        first = end


def find_words(
    data: np.ndarray, offsets: np.ndarray, is_word: np.ndarray, fold: np.ndarray | None = None
) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Starts, ends and hashes of the words in ``data``, and where each text's words begin (one more at the end)."""
    n, a, found = len(data), 0, []
    while a < n:
        b = min(n, a + STEP_BYTES)
        while b < n:  # on to the end of the word that b lies in
            gap = np.flatnonzero(~is_word[_folded(data[b : b + STEP_BYTES], fold)])
            b = b + int(gap[0]) if len(gap) else min(n, b + STEP_BYTES)
            if len(gap):
                break
        part = _folded(data[a:b], fold)
        inside = is_word[part]
        cuts = offsets[(offsets > a) & (offsets < b)] - a
        before = np.zeros(b - a + 1, bool)
        before[1:] = inside
        after = before.copy()
        before[cuts] = False
        starts = np.flatnonzero(inside & ~before[:-1])
        after[:-1] = inside
        after[-1] = False
        after[cuts] = False
        ends = np.flatnonzero(inside & ~after[1:]) + 1
        found.append((starts + a, ends + a, BYTES.spans(BYTE_VALUES[part], starts, ends)))
        a = b
    if not found:
        return np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, U64), np.zeros(len(offsets), np.int64)
    starts, ends, hashes = (np.concatenate(x) for x in zip(*found, strict=True))
    return starts, ends, hashes, np.searchsorted(starts, offsets)


def _folded(data: np.ndarray, fold: np.ndarray | None) -> np.ndarray:
    return data if fold is None else fold[data]


def whole_windows(first: np.ndarray, n: int, size: int) -> np.ndarray:
    """True for each of ``n`` values at which a window of ``size`` lies within one text; ``first``: where texts begin."""
    left = np.repeat(first[1:], np.diff(first)) - np.arange(n)
    return left >= size


def pack(values: np.ndarray) -> bytes:
    """Sorted 64-bit values as compressed differences: about log2(range / count) bits each."""
    steps = np.diff(values, prepend=U64(0))
    return zstandard.ZstdCompressor(level=1).compress(steps.view(np.uint8).reshape(-1, 8).T.tobytes())


def unpack(blob: bytes) -> np.ndarray:
    planes = np.frombuffer(zstandard.ZstdDecompressor().decompress(blob), np.uint8)
    return np.cumsum(np.ascontiguousarray(planes.reshape(8, -1).T).view(U64).ravel(), dtype=U64)


def map_text(
    docs: DataFrame, kernel: Callable[..., list], added: str, column: str = "text", also: tuple[str, ...] = ()
) -> DataFrame:
    """``docs`` with the columns of the DDL string ``added``, which ``kernel`` makes from each slice of ``column``.

    ``kernel`` gets an Arrow array of a few megabytes (or one longer text) and returns a list of
    equally long arrays, one per added column; the same rows of the columns ``also`` are its further
    arguments. An existing column with the name of an added one is replaced.
    """
    new = T.StructType.fromDDL(added)
    kept = [f for f in docs.schema if f.name not in new.names]
    names = [f.name for f in kept]
    # Inputs that stay are sent once; only those that make way for a new column are sent besides.
    sent = [*names, *dict.fromkeys(c for c in (column, *also) if c not in names)]
    inputs = [sent.index(c) for c in (column, *also)]
    rows = docs.select(*sent)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            source = batch.column(inputs[0])
            for first, end, _, _ in text_slices(source):
                columns = [c.slice(first, end - first) for c in batch.columns]
                made = kernel(*[columns[i] for i in inputs])
                yield pa.RecordBatch.from_arrays([*columns[: len(names)], *made], names=[*names, *new.names])
        pa.default_memory_pool().release_unused()  # the worker process lives on for other tasks

    tune_for_long_rows(docs.sparkSession)
    return rows.mapInArrow(run, T.StructType([*kept, *new.fields]))


def list_array(values: pa.Array, sizes: np.ndarray) -> pa.ListArray:
    """Lists of the given sizes over consecutive ``values``."""
    return pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(sizes)]), pa.int32()), values)
