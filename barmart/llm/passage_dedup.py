"""Removal of word passages that an earlier document already holds.

A window is ``n`` consecutive words.  A word goes if it lies in a window that
also starts in a document with a smaller id.

1. A count-min sketch, merged from the partitions, counts short word groups.
   Each window is represented by the group with the smallest hash among those
   inside it, so equal windows share their group and a window's estimate is
   never below its true count.
2. A second pass groups exactly the windows estimated repeated, and no others.
   Windows in very many documents are settled first by a small table of their
   smallest ids, so no task receives all copies of one passage.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barmart.llm import countmin
from barmart.llm.textbytes import WHITESPACE, Texts, Words, gram_hashes, map_texts, pieces

GROUP = 5


def _windows(texts: Texts, n: int) -> tuple[Words, np.ndarray, np.ndarray, np.ndarray]:
    """Words, window starts, window hashes, and the smallest group hash inside each window."""
    words = Words(texts, WHITESPACE)
    starts, hashes = words.gram_starts(n), words.hashes()
    short = min(GROUP, n)
    least = groups = gram_hashes(hashes, np.arange(max(0, len(hashes) - short + 1)), short, seed=1)
    width, span = 1, n - short + 1
    while width < span:
        step = min(width, span - width)
        least = np.minimum(least[:-step], least[step:]) if len(least) > step else groups[:0]
        width += step
    return words, starts, gram_hashes(hashes, starts, n), least[starts] if len(starts) else groups[:0]


def _least_ids(docs: DataFrame, sketch, n: int, hot: int) -> tuple[np.ndarray, np.ndarray]:
    """Windows held by at least ``hot`` documents, sorted by hash, with their smallest document ids."""

    def step(batches):
        held = []

        def merged():
            keys, ids, counts = (np.concatenate(x) for x in zip(*held, strict=True))
            order = np.lexsort((ids, keys))
            keys, ids, counts = keys[order], ids[order], counts[order]
            first = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]]))
            return keys[first], ids[first], np.add.reduceat(counts, first)

        for batch in batches:
            for part, data, offsets in pieces(batch):
                texts = Texts(part.column(0), data, offsets)
                words, starts, keys, least = _windows(texts, n)
                often = sketch.is_frequent(least)
                if often.any():
                    held.append((keys[often], texts.ids[words.doc[starts[often]]], np.ones(int(often.sum()), np.int64)))
                    if len(held) > 64:
                        held = [merged()]
        if held:
            keys, ids, counts = merged()
            yield pa.record_batch({"window": pa.array(keys.view(np.int64)), "doc_id": pa.array(ids.astype(np.int64)), "n": pa.array(counts)})

    rows = (
        docs.mapInArrow(step, "window long, doc_id long, n long")
        .groupBy("window")
        .agg(F.min("doc_id").alias("doc_id"), F.sum("n").alias("n"))
        .where(F.col("n") >= hot)
        .select("window", "doc_id")
        .toArrow()
    )
    keys = rows.column(0).to_numpy().view(np.uint64)
    order = np.argsort(keys)
    return keys[order], rows.column(1).to_numpy()[order]


def repeated_windows(docs: DataFrame, n: int = 13, cells: int = 1 << 27, hot_share: float = 0.002) -> DataFrame:
    """Window starts (word numbers) whose words also start in a document with a smaller id.

    Returns a row of ``doc_id`` and ``start`` for each.  ``cells``
    sizes the sketch (a quarter byte each); ``hot_share`` is the share of
    documents from which a window counts as very common, which bounds the
    table of such windows to the mean document length over that share.
    """
    spark, docs = docs.sparkSession, docs.select("doc_id", "text").where("doc_id IS NOT NULL")
    hot = max(100, int(docs.count() * hot_share))

    def keys(batch):
        for _, data, offsets in pieces(batch):
            words, starts, _, least = _windows(Texts(None, data, offsets), n)
            if len(least):
                new = np.concatenate([[True], (least[1:] != least[:-1]) | (words.doc[starts[1:]] != words.doc[starts[:-1]])])
                yield least[new]

    sketch = countmin.build(docs, keys, cells, hot)
    common = _least_ids(docs, sketch, n, hot) if len(sketch.frequent[0]) else (np.empty(0, np.uint64), np.empty(0, np.int64))
    shared = spark.sparkContext.broadcast((sketch, common))

    def candidates(texts: Texts):
        sketch, (hot_keys, hot_ids) = shared.value
        words, starts, found, least = _windows(texts, n)
        keep = sketch.is_repeated(least)
        starts, found = starts[keep], found[keep]
        doc = words.doc[starts] if len(starts) else starts
        ids, place = texts.ids[doc].astype(np.int64), starts - words.first[doc]
        known = np.zeros(len(starts), dtype=bool)
        if len(hot_keys) and len(starts):
            at = np.minimum(np.searchsorted(hot_keys, found), len(hot_keys) - 1)
            common = hot_keys[at] == found
            known = common & (hot_ids[at] < ids)
            # Settled windows travel under their own document's key, spread over all tasks.
            found = np.where(known, ids.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15), found)
            use = known | ~common
            found, ids, place, known = found[use], ids[use], place[use], known[use]
        return pa.record_batch({"window": pa.array(found.view(np.int64)), "doc_id": pa.array(ids), "place": pa.array(np.where(known, -1 - place, place).astype(np.int32))})

    def later(batches):
        """Rows come sorted by window and id: all but the first document of a window repeat it."""
        window = owner = None
        for batch in batches:
            keys, ids, place = (batch.column(i).to_numpy() for i in range(3))
            if not len(keys):
                continue
            new = np.concatenate([[keys[0] != window], keys[1:] != keys[:-1]])
            first = np.maximum.accumulate(np.where(new, np.arange(len(keys)), -1))
            owners = np.where(first >= 0, ids[first], owner if owner is not None else 0)
            hit = (place < 0) | (ids > owners)
            window, owner = keys[-1], owners[-1]
            yield pa.record_batch({"doc_id": pa.array(ids[hit]), "start": pa.array(np.where(place < 0, -1 - place, place)[hit])})

    return (
        map_texts(docs, candidates, "window long, doc_id long, place int")
        .repartition("window")
        .sortWithinPartitions("window", "doc_id")
        .mapInArrow(later, "doc_id long, start int")
    )


def remove_repeated_passages(docs: DataFrame, n: int = 13, **options) -> DataFrame:
    """Take repeated passages out of every document.

    Returns ``doc_id``, ``n_words``, ``n_removed`` and ``text``, the kept words
    joined by single spaces.  A null text has no words; texts shorter than a
    window keep all of theirs.  Rows without an id are left out.  Rows that
    share an id count as one document and come back as separate rows.
    """
    return _rewritten(docs, n, False, options)


def passage_digests(docs: DataFrame, n: int = 13, **options) -> DataFrame:
    """As :func:`remove_repeated_passages`, with ``kept_sha256`` of the kept text instead of the text."""
    return _rewritten(docs, n, True, options)


def _rewritten(docs: DataFrame, n: int, digest: bool, options: dict) -> DataFrame:
    found = repeated_windows(docs, n, **options).groupBy("doc_id").agg(F.collect_list("start").alias("starts"))
    joined = docs.select("doc_id", "text").where("doc_id IS NOT NULL").join(found, "doc_id", "left")

    def rewrite(batches):
        for batch in batches:
            for part, data, offsets in pieces(batch):
                yield step(part, Texts(None, data, offsets))

    def step(part, texts):
        words = Words(texts, WHITESPACE)
        lists = part.column(2)
        counts = lists.value_lengths().fill_null(0).to_numpy(zero_copy_only=False)
        at = lists.flatten().to_numpy() + np.repeat(words.first[:-1], counts)
        edge = np.zeros(len(words) + n + 1, dtype=np.int32)
        np.add.at(edge, at, 1)
        np.add.at(edge, at + n, -1)
        gone = np.cumsum(edge)[: len(words)] > 0
        removed = np.diff(np.concatenate([[0], np.cumsum(gone)])[words.first])
        kept = [data.tobytes() for data in joined_words(words, ~gone)]
        text = pa.array([hashlib.sha256(x).hexdigest() for x in kept]) if digest else pa.array(kept, pa.binary()).cast(pa.string())
        return pa.record_batch([part.column(0), pa.array(words.counts.astype(np.int64)), pa.array(removed.astype(np.int64)), text], names=["doc_id", "n_words", "n_removed", "kept"])

    out = "kept_sha256" if digest else "text"
    return joined.select("doc_id", "text", "starts").mapInArrow(rewrite, "doc_id long, n_words long, n_removed long, kept string").withColumnRenamed("kept", out)


def joined_words(words: Words, keep: np.ndarray) -> list[np.ndarray]:
    """Each document's kept words, joined by one space."""
    starts, ends, doc = words.starts[keep], words.ends[keep], words.doc[keep]
    if not len(starts):
        return [words.data[:0]] * len(words.counts)
    data = words.data.copy()
    followed = np.append(doc[1:] == doc[:-1], False)
    data[ends[followed]] = 0x20
    edge = np.zeros(len(data) + 2, dtype=np.int8)
    edge[starts] += 1
    edge[ends + followed] -= 1
    inside = np.cumsum(edge, dtype=np.int8)[: len(data)] > 0
    size = np.bincount(doc, weights=ends - starts + followed, minlength=len(words.counts)).astype(np.int64)
    return np.split(data[inside], np.cumsum(size)[:-1])
