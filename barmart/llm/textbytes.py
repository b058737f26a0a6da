"""Vectorised text processing on the byte buffers of Arrow string columns.

A batch of texts is one UTF-8 byte array plus document offsets, so words,
their hashes and n-grams of a whole batch come from a few numpy passes.
Every separator used here is ASCII, which makes bytes as good as characters.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

SLICE_BYTES = 1 << 20
_BASE = 0x9E3779B97F4A7C15
_MASK = (1 << 64) - 1


def separators(*ranges: tuple[int, int]) -> np.ndarray:
    """A 256-entry table that is true for the bytes in the given inclusive ranges."""
    table = np.zeros(256, dtype=bool)
    for low, high in ranges:
        table[low : high + 1] = True
    return table


#: Splits at space, tab, line feed, vertical tab, form feed and carriage return.
WHITESPACE = separators((0x20, 0x20), (0x09, 0x0D))
#: Splits at every ASCII byte that is no digit and no lower-case letter.
PUNCTUATION = separators((0x00, 0x2F), (0x3A, 0x60), (0x7B, 0x7F))

LOWER = np.arange(256, dtype=np.uint8)
LOWER[ord("A") : ord("Z") + 1] += 32


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every input bit reaches every output bit."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


_BYTE_VALUES = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_BASE))


@lru_cache(maxsize=4)
def _powers(base: int, size: int) -> np.ndarray:
    out = np.full(size, base, dtype=np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, seed: int = 0) -> np.ndarray:
    """A 64-bit hash of the bytes of each span, whatever surrounds it."""
    size = 1 << max(16, len(data).bit_length())
    base = (_BASE + 8 * seed) & _MASK
    total = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum(_BYTE_VALUES[data] * _powers(base, size)[: len(data)], out=total[1:])
    return mix((total[ends] - total[starts]) * _powers(pow(base, -1, 1 << 64), size)[starts])


class Texts:
    """Some documents: ids, and their texts as one byte array (a null text is empty)."""

    def __init__(self, column: pa.Array | None, data: np.ndarray, offsets: np.ndarray):
        self.column, self.data, self.offsets = column, data, offsets

    @property
    def ids(self) -> np.ndarray:
        """The ids as numbers, where none is null."""
        return self.column.to_numpy(zero_copy_only=False)

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def text(self, i: int) -> bytes:
        return self.data[self.offsets[i] : self.offsets[i + 1]].tobytes()


def text_array(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Bytes and document offsets of an Arrow string or binary array."""
    column = pc.fill_null(column, b"" if pa.types.is_binary(column.type) or pa.types.is_large_binary(column.type) else "")
    wide = pa.types.is_large_string(column.type) or pa.types.is_large_binary(column.type)
    _, ends, values = column.buffers()
    if len(column) == 0 or values is None:
        return np.empty(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    offsets = np.frombuffer(ends, np.int64 if wide else np.int32)[column.offset : column.offset + len(column) + 1]
    offsets = offsets.astype(np.int64)
    return np.frombuffer(values, np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]


def pieces(batch: pa.RecordBatch, text: str = "text", size: int = SLICE_BYTES) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Cut a batch into runs of whole documents of about ``size`` bytes; a longer document stands alone."""
    data, offsets = text_array(batch.column(batch.schema.get_field_index(text)))
    at, n = 0, batch.num_rows
    while at < n:
        to = int(np.searchsorted(offsets, offsets[at] + size, side="right")) - 1
        to = min(n, max(to, at + 1))
        yield batch.slice(at, to - at), data[offsets[at] : offsets[to]], offsets[at : to + 1] - offsets[at]
        at = to


def map_texts(docs: DataFrame, step: Callable[[Texts], pa.RecordBatch | None], schema: str, id_column: str = "doc_id", text: str = "text") -> DataFrame:
    """Apply ``step`` to bounded groups of documents on the executors."""

    def run(batches):
        for batch in batches:
            for part, data, offsets in pieces(batch, text):
                out = step(Texts(part.column(0), data, offsets))
                if out is not None and out.num_rows:
                    yield out

    return docs.select(id_column, text).mapInArrow(run, schema)


def keep_texts(docs: DataFrame, keep: Callable[[Texts], np.ndarray], id_column: str = "doc_id", text: str = "text") -> DataFrame:
    """The rows for which ``keep`` is true, with all their columns; each row counts by itself, whatever its id."""

    def run(batches):
        for batch in batches:
            for part, data, offsets in pieces(batch, text):
                yield part.filter(pa.array(keep(Texts(part.column(part.schema.get_field_index(id_column)), data, offsets)), pa.bool_()))

    return docs.mapInArrow(run, docs.schema)


class Words:
    """The words of some documents, in order: byte starts and ends, and each document's first word."""

    def __init__(self, texts: Texts, split: np.ndarray, lower: bool = False):
        data, offsets = texts.data, texts.offsets
        self.data = data = LOWER[data] if lower else data
        inside = np.zeros(len(data) + 2, dtype=bool)
        np.logical_not(split[data], out=inside[1:-1])
        starts = inside[1:-1] & ~inside[:-2]
        ends = inside[1:-1] & ~inside[2:]
        # A word stops where its document stops, even when the next one goes on without a separator.
        full = offsets[:-1][offsets[1:] > offsets[:-1]]
        starts[full] = inside[1:-1][full]
        last = full[1:] - 1
        ends[last] = inside[1:-1][last]
        self.starts = np.flatnonzero(starts)
        self.ends = np.flatnonzero(ends) + 1
        self.first = np.searchsorted(self.starts, offsets)
        self.counts = np.diff(self.first)

    def __len__(self) -> int:
        return len(self.starts)

    @property
    def doc(self) -> np.ndarray:
        """Index of the document that holds each word."""
        return np.repeat(np.arange(len(self.counts)), self.counts)

    def hashes(self, stem: int | None = None) -> np.ndarray:
        """A 64-bit hash of each word's bytes, or of its first ``stem`` bytes; the same in every batch."""
        ends = self.ends if stem is None else np.minimum(self.ends, self.starts + stem)
        return span_hashes(self.data, self.starts, ends)

    def gram_starts(self, n: int) -> np.ndarray:
        """Indices of the words at which ``n`` words of one document start."""
        room = np.repeat(self.first[1:], self.counts) - np.arange(len(self))
        return np.flatnonzero(room >= n)


def gram_hashes(words: np.ndarray, starts: np.ndarray, n: int, seed: int = 0) -> np.ndarray:
    """A 64-bit hash of the ``n`` consecutive word hashes from each start."""
    if len(starts) == 0:
        return np.empty(0, np.uint64)
    step = (0xD6E8FEB86659FD93 + 2 * seed) & _MASK
    total = np.zeros(len(words) - n + 1, dtype=np.uint64)
    for j in range(n):
        total *= np.uint64(step)
        total += words[j : len(words) - n + 1 + j]
    return mix(total[starts] + np.uint64(n))


def ragged(lengths: np.ndarray) -> np.ndarray:
    """0, 1, ... up to each length, one run after the other."""
    ends = np.cumsum(lengths)
    return np.arange(ends[-1] if len(ends) else 0) - np.repeat(ends - lengths, lengths)


def list_array(values: np.ndarray, counts: np.ndarray) -> pa.ListArray:
    """An Arrow list per count, cut from ``values`` in order."""
    return pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(counts)]).astype(np.int32)), pa.array(values))
