"""Finding benchmark passages in documents by multi-pattern search (Wu and Manber).

The patterns are the benchmark's windows of ``n`` consecutive words.  The
search looks at the last two words under a pattern-sized frame.  A shift table
tells how far the frame can move before any pattern could fit; only where the
shift is zero are the patterns that end in these two words taken from their
bucket and compared word by word.  All frames of a batch move together.
"""

from __future__ import annotations

from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barmart.llm.textbytes import PUNCTUATION, Texts, Words, gram_hashes, keep_texts, map_texts, span_hashes, text_array

SEGMENT = 256
_TABLE_BITS = 16


class Searcher:
    """Finds patterns of one length; ``patterns`` has a row of word hashes for each."""

    def __init__(self, patterns: np.ndarray):
        self.length = patterns.shape[1]
        self.block = min(2, self.length)
        blocks = [self._blocks(patterns[:, i : i + self.block].ravel())[:: self.block] for i in range(self.length - self.block + 1)]
        self.shift = np.full(1 << _TABLE_BITS, len(blocks), dtype=np.int64)
        for i, keys in enumerate(blocks):
            at = self._slot(keys)
            self.shift[at] = np.minimum(self.shift[at], len(blocks) - 1 - i)
        self.order = np.argsort(blocks[-1], kind="stable")
        self.suffixes, self.patterns = blocks[-1][self.order], patterns[self.order]

    def _blocks(self, words: np.ndarray) -> np.ndarray:
        return gram_hashes(words, np.arange(len(words) - self.block + 1), self.block)

    @staticmethod
    def _slot(keys: np.ndarray) -> np.ndarray:
        return (keys & np.uint64((1 << _TABLE_BITS) - 1)).astype(np.int64)

    def find(self, words: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Starts of all occurrences and the pattern at each; ``first`` holds the documents' word offsets."""
        if len(words) < self.length:
            return np.empty(0, np.int64), np.empty(0, np.int64)
        keys = self._blocks(words)
        shifts = self.shift[self._slot(keys)]
        # Each cursor is the place of a frame's last block; it walks through its own segment.
        ahead = self.length - self.block
        begin, end = first[:-1] + ahead, first[1:] - self.block + 1
        count = np.maximum(0, -(-(end - begin) // SEGMENT))
        doc = np.repeat(np.arange(len(count)), count)
        at = begin[doc] + SEGMENT * (np.arange(len(doc)) - np.repeat(np.cumsum(count) - count, count))
        stop = np.minimum(at + SEGMENT, end[doc])
        starts, found = [], []
        while len(at):
            step = shifts[at]
            near = at[step == 0]
            if len(near):
                low, high = (np.searchsorted(self.suffixes, keys[near], side) for side in ("left", "right"))
                while len(near := near[low < high]):
                    low, high = low[low < high], high[low < high]
                    same = (words[(near - ahead)[:, None] + np.arange(self.length)] == self.patterns[low]).all(axis=1)
                    starts.append(near[same] - ahead)
                    found.append(self.order[low[same]])
                    low = low + 1
            at = at + np.maximum(step, 1)
            at, stop = at[at < stop], stop[at < stop]
        return np.concatenate([np.empty(0, np.int64), *starts]), np.concatenate([np.empty(0, np.int64), *found])


def compile_benchmark(ids: list[str | None], texts: pa.Array, n: int) -> list[tuple[Searcher, list[list[str]]]]:
    """A searcher for each pattern length, with the items that hold each pattern."""
    data, offsets = text_array(texts)
    words = Words(Texts(None, data, offsets), PUNCTUATION, lower=True)
    hashes, owners = words.hashes(), {}
    for item, low, high in zip(ids, words.first[:-1], words.first[1:], strict=True):
        size = min(n, high - low)
        for start in range(low, high - size + 1 if size else low):
            owners.setdefault(size, {}).setdefault(hashes[start : start + size].tobytes(), set()).add(item)
    return [
        (Searcher(np.frombuffer(b"".join(found), np.uint64).reshape(-1, size)), [sorted(x for x in items if x is not None) for items in found.values()])
        for size, found in sorted(owners.items())
    ]


def _covered(spans: Column) -> Column:
    """Number of words inside at least one span."""
    return F.aggregate(
        F.array_sort(spans),
        F.struct(F.lit(0).cast("long").alias("n"), F.lit(0).alias("end")),
        lambda a, s: F.struct(
            (a.n + F.greatest(F.lit(0), s.end - F.greatest(a.end, s.start))).cast("long").alias("n"), F.greatest(a.end, s.end).alias("end")
        ),
        lambda a: a.n,
    )


def benchmark_hits(docs: DataFrame, benchmark: DataFrame, n: int = 10, block_chars: int = 20_000_000) -> DataFrame:
    """Where documents hold ``n`` consecutive words of a benchmark item.

    Case and punctuation don't count.  An item with fewer words is searched
    whole; an item without words matches nothing.  Returns ``doc_id``,
    ``n_words``, ``n_hit`` (words inside any occurrence), ``spans`` (word
    numbers, end exclusive) and ``items`` (ids of the items found, as sorted
    strings; items without an id count as hits but are not listed).  A null
    text has no words.  The benchmark is sent to the executors in blocks of at
    most about ``block_chars`` characters, one search for each block.  However
    many there are, rows that repeat an id or have none come back one by one.
    """
    searches = _blocks(benchmark, n, block_chars)
    found = reduce(DataFrame.unionByName, [_search(docs, searchers) for searchers in searches])
    if len(searches) > 1:
        # Rows with the same id and text have the same hits; each block returned all of them.
        found = found.groupBy("doc_id", "digest", "n_words").agg(
            F.flatten(F.collect_list("spans")).alias("spans"),
            F.array_sort(F.array_distinct(F.flatten(F.collect_list("items")))).alias("items"),
            F.count("*").alias("rows"),
        )
        found = found.withColumn("copy", F.explode(F.sequence(F.lit(1), (F.col("rows") / len(searches)).cast("int"))))
    return found.select("doc_id", "n_words", _covered(F.col("spans")).alias("n_hit"), "spans", "items")


def _blocks(benchmark: DataFrame, n: int, block_chars: int) -> list:
    """Searchers for all of the benchmark, sent to the executors in bounded blocks."""
    size = benchmark.agg(F.sum(F.length("text")).alias("n")).first().n or 0
    blocks, out = max(1, -(-size // block_chars)), []
    for block in range(blocks):
        part = benchmark.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block)
        items = part.select(F.col("item_id").cast("string").alias("item_id"), "text").toArrow()
        searchers = compile_benchmark(items.column(0).to_pylist(), items.column(1).combine_chunks(), n)
        out.append(benchmark.sparkSession.sparkContext.broadcast(searchers))
    return out


def _search(docs: DataFrame, searchers) -> DataFrame:
    def step(texts: Texts) -> pa.RecordBatch:
        words = Words(texts, PUNCTUATION, lower=True)
        hashes = words.hashes()
        edge = np.zeros(len(words) + 1, dtype=np.int64)
        items: dict[int, set[str]] = {}
        for searcher, owners in searchers.value:
            starts, patterns = searcher.find(hashes, words.first)
            np.add.at(edge, starts, 1)
            np.add.at(edge, starts + searcher.length, -1)
            doc = np.searchsorted(words.first, starts, side="right") - 1
            for d, p in np.unique(np.stack([doc, patterns], axis=1), axis=0).tolist():
                items.setdefault(d, set()).update(owners[p])
        hit = np.concatenate([[False], np.cumsum(edge[:-1]) > 0, [False]])
        new = np.zeros(len(words) + 1, dtype=bool)
        new[words.first] = True
        begins = np.flatnonzero(hit[1:] & (~hit[:-1] | new))
        ends = np.flatnonzero(hit[:-1] & (~hit[1:] | new))
        doc = np.searchsorted(words.first, begins, side="right") - 1
        base = words.first[doc]
        spans = pa.StructArray.from_arrays([pa.array((begins - base).astype(np.int32)), pa.array((ends - base).astype(np.int32))], ["start", "end"])
        cuts = np.concatenate([[0], np.cumsum(np.bincount(doc, minlength=len(texts)))]).astype(np.int32)
        return pa.record_batch(
            {
                "doc_id": texts.column,
                "digest": pa.array(span_hashes(texts.data, texts.offsets[:-1], texts.offsets[1:]).view(np.int64)),
                "n_words": pa.array(words.counts.astype(np.int64)),
                "spans": pa.ListArray.from_arrays(pa.array(cuts), spans),
                "items": pa.array([sorted(items.get(i, ())) for i in range(len(texts))], pa.list_(pa.string())),
            }
        )

    return map_texts(docs, step, "doc_id long, digest long, n_words long, spans array<struct<start:int,end:int>>, items array<string>")


def without_contaminated(docs: DataFrame, benchmark: DataFrame, n: int = 10, block_chars: int = 20_000_000) -> DataFrame:
    """The documents that hold no benchmark passage, with all their columns.

    Rows without an id or with a repeated one are judged alike, each by its text.
    """

    def clean(texts: Texts, searchers) -> np.ndarray:
        words = Words(texts, PUNCTUATION, lower=True)
        hashes, keep = words.hashes(), np.ones(len(texts), dtype=bool)
        for searcher, _ in searchers.value:
            starts, _ = searcher.find(hashes, words.first)
            keep[np.searchsorted(words.first, starts, side="right") - 1] = False
        return keep

    for searchers in _blocks(benchmark, n, block_chars):
        docs = keep_texts(docs, partial(clean, searchers=searchers))
    return docs
