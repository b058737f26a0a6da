"""A distributed count-min sketch over 64-bit keys.

Each partition counts its keys in two rows of hashed cells and sends only the
cells it used, in blocks.  Spark adds the blocks up.  A key's estimate is the
smaller of its two cells, which is never below its true count.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

BLOCK = 1 << 16
ROWS = 2
_FLUSH = 4_000_000


def _cells(keys: np.ndarray, row: int, cells: int) -> np.ndarray:
    """Cell of each key in a row; ``cells`` is a power of two up to 2**32."""
    return (keys >> np.uint64(32 * row)) & np.uint64(cells - 1)


@dataclass
class CountMin:
    """Merged sketch: a bit for each cell counted at least twice, and the cells counted at least ``hot`` times."""

    cells: int
    repeated: np.ndarray
    frequent: list[np.ndarray]

    def is_repeated(self, keys: np.ndarray) -> np.ndarray:
        """True wherever the estimate is two or more: for every repeated key, and for a few others."""
        out = np.ones(len(keys), dtype=bool)
        for row in range(ROWS):
            at = _cells(keys, row, self.cells)
            out &= (self.repeated[row][at >> np.uint64(3)] >> (at & np.uint64(7)).astype(np.uint8)) & 1 == 1
        return out

    def is_frequent(self, keys: np.ndarray) -> np.ndarray:
        """True wherever the estimate reaches the ``hot`` count."""
        out = np.ones(len(keys), dtype=bool)
        for row in range(ROWS):
            hot = self.frequent[row]
            if not len(hot):
                return np.zeros(len(keys), dtype=bool)
            at = _cells(keys, row, self.cells)
            near = np.minimum(np.searchsorted(hot, at), len(hot) - 1)
            out &= hot[near] == at
        return out


def _blocks(keys: np.ndarray, cells: int) -> Iterator[pa.RecordBatch]:
    for row in range(ROWS):
        at, n = np.unique(_cells(keys, row, cells), return_counts=True)
        block = at // np.uint64(BLOCK)
        cuts = np.flatnonzero(np.diff(block)) + 1
        firsts = np.concatenate([[0], cuts]).astype(np.int64)
        inside, n = (at % np.uint64(BLOCK)).astype(np.uint16), np.minimum(n, 255).astype(np.uint8)
        yield pa.record_batch(
            {
                "block": pa.array(block[firsts].astype(np.int64) + row * (cells // BLOCK)),
                "cells": pa.array([x.tobytes() for x in np.split(inside, cuts)], pa.binary()),
                "counts": pa.array([x.tobytes() for x in np.split(n, cuts)], pa.binary()),
            }
        )


def build(docs: DataFrame, keys: Callable[[pa.RecordBatch], Iterator[np.ndarray]], cells: int, hot: int) -> CountMin:
    """Sketch the keys that ``keys`` finds in each batch of ``docs``.

    The merged sketch is small and of fixed size: two bit rows of ``cells``
    bits.  With more keys than cells, more keys look repeated, but none is lost.
    """

    def count(batches):
        held, size = [], 0
        for batch in batches:
            for found in keys(batch):
                held.append(found)
                size += len(found)
                if size >= _FLUSH:
                    yield from _blocks(np.concatenate(held), cells)
                    held, size = [], 0
        if size:
            yield from _blocks(np.concatenate(held), cells)

    def merge(batches):
        # Rows arrive sorted by block, so one block of counters is held at a time.
        now, total = None, None

        def bits():
            many = np.flatnonzero(total >= hot).astype(np.uint16)
            return pa.record_batch({"block": pa.array([now]), "repeated": pa.array([np.packbits(total >= 2, bitorder="little").tobytes()], pa.binary()), "frequent": pa.array([many.tobytes()], pa.binary())})

        for batch in batches:
            for block, at, n in zip(*(batch.column(i).to_pylist() for i in range(3)), strict=True):
                if block != now:
                    if now is not None:
                        yield bits()
                    now, total = block, np.zeros(BLOCK, np.int64)
                total[np.frombuffer(at, np.uint16)] += np.frombuffer(n, np.uint8)
        if now is not None:
            yield bits()

    parts = (
        docs.mapInArrow(count, "block long, cells binary, counts binary")
        .repartition("block")
        .sortWithinPartitions("block")
        .mapInArrow(merge, "block long, repeated binary, frequent binary")
    )
    repeated = [np.zeros(cells // 8, np.uint8) for _ in range(ROWS)]
    frequent: list[list[np.ndarray]] = [[] for _ in range(ROWS)]
    for part in parts.toLocalIterator():
        row, block = divmod(part.block, cells // BLOCK)
        repeated[row][block * BLOCK // 8 : (block + 1) * BLOCK // 8] = np.frombuffer(part.repeated, np.uint8)
        if part.frequent:
            frequent[row].append(np.frombuffer(part.frequent, np.uint16).astype(np.uint64) + np.uint64(block * BLOCK))
    return CountMin(cells, np.stack(repeated), [np.sort(np.concatenate(x)) if x else np.empty(0, np.uint64) for x in frequent])
