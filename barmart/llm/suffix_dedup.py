"""Removal of byte strings that already stand earlier in the corpus.

A string of ``n`` bytes goes wherever it also starts earlier, in a document
with a smaller id or further up in the same one.  Strings are compared in
suffix order:

1. Every string is led by an anchor, the place inside it whose next bytes have
   the smallest hash.  Equal strings have their anchor at the same distance, so
   only the suffixes from anchors on need to be ordered, with the few bytes
   before them.  A merged count-min sketch leaves out anchors that occur once.
2. Spark samples splitters and deals the suffixes out by their leading bytes.
3. Each task sorts the strings around equal anchors by a multikey quicksort,
   eight bytes at a time: strings that differ are told apart at once, and only
   ties go on to the next bytes.
4. Ranges may divide the strings of one anchor.  So the strings at both ends of
   a range that looked new there are compared across ranges by their digests.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barmart.llm import countmin
from barmart.llm.stash import stash
from barmart.llm.textbytes import Texts, map_texts, pieces, ragged, span_hashes

_PLACE_BITS = 30


def _anchors(data: np.ndarray, offsets: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Runs of string starts that share an anchor: document, first start, last start, anchor, and the anchor's hash."""
    gram = n // 3
    if len(data) < n:
        return (np.empty(0, np.int64),) * 4 + (np.empty(0, np.uint64),)
    at = np.arange(len(data) - gram + 1)
    hashes = span_hashes(data, at, at + gram)
    # Hash and place in one number, so that the smallest is the leftmost of the smallest hashes.
    least = (hashes >> np.uint64(_PLACE_BITS)) << np.uint64(_PLACE_BITS) | at.astype(np.uint64)
    width, span = 1, n - gram + 1
    while width < span:
        step = min(width, span - width)
        least = np.minimum(least[:-step], least[step:])
        width += step
    room = np.repeat(offsets[1:], np.diff(offsets))[: len(least)] - np.arange(len(least))
    start = np.flatnonzero(room >= n)
    if not len(start):
        return _anchors(data[:0], offsets, n)
    anchor = (least[start] & np.uint64((1 << _PLACE_BITS) - 1)).astype(np.int64)
    new = np.flatnonzero(np.concatenate([[True], (anchor[1:] != anchor[:-1]) | (np.diff(start) != 1)]))
    last = start[np.append(new[1:], len(start)) - 1]
    first, anchor = start[new], anchor[new]
    return np.searchsorted(offsets, first, side="right") - 1, first, last, anchor, hashes[anchor]


def _binary(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> pa.Array:
    size = ends - starts
    cuts = np.concatenate([[0], np.cumsum(size)]).astype(np.int32)
    values = data[np.repeat(starts, size) + ragged(size)]
    return pa.Array.from_buffers(pa.binary(), len(size), [None, pa.py_buffer(cuts), pa.py_buffer(values)])


def _suffixes(docs: DataFrame, n: int, cells: int) -> DataFrame:
    """Suffixes from repeated anchors on, with what comes before them; ``known`` marks runs that stand earlier in the same batch."""

    def keys(batch):
        for _, data, offsets in pieces(batch):
            yield _anchors(data, offsets, n)[4]

    shared = docs.sparkSession.sparkContext.broadcast(countmin.build(docs, keys, cells, 1 << 62))

    def step(texts: Texts) -> pa.RecordBatch:
        doc, first, last, anchor, hashes = _anchors(texts.data, texts.offsets, n)
        keep = shared.value.is_repeated(hashes)
        doc, first, last, anchor = doc[keep], first[keep], last[keep], anchor[keep]
        whole = span_hashes(texts.data, first, last + n) + (anchor - first).astype(np.uint64)
        ids = texts.ids[doc].astype(np.int64) if len(doc) else doc
        order = np.lexsort((first, ids, whole))
        known = np.zeros(len(doc), dtype=bool)
        known[order[1:]] = whole[order[1:]] == whole[order[:-1]]
        # Settled runs travel without their text, under a scattered key.
        scattered = whole ^ (first.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
        data = np.concatenate([texts.data, scattered.view(np.uint8)])
        key = len(texts.data) + 8 * np.arange(len(doc))
        return pa.record_batch(
            {
                "suffix": _binary(data, np.where(known, key, anchor), np.where(known, key + 8, last + n)),
                "before": _binary(data, np.where(known, key, first), np.where(known, key, anchor)),
                "doc_id": pa.array(ids),
                "start": pa.array(first - texts.offsets[doc]),
                "end": pa.array(last - texts.offsets[doc] + 1),
                "known": pa.array(known),
            }
        )

    return map_texts(docs, step, "suffix binary, before binary, doc_id long, start long, end long, known boolean")


def multikey_groups(data: np.ndarray, starts: np.ndarray, groups: np.ndarray, n: int) -> np.ndarray:
    """Number the sets of equal ``n``-byte strings within each group; -1 for strings without an equal.

    All ranges of equal strings so far are split at once by their next eight bytes.
    """
    letters = np.ndarray((max(0, len(data) - 7),), dtype=">u8", buffer=data, strides=(1,))
    out = np.full(len(starts), -1, dtype=np.int64)
    rows, ties = np.arange(len(starts)), groups
    for depth in [None, *range(0, n - 8, 8), n - 8]:
        letter = np.zeros(len(rows), np.uint64) if depth is None else letters[starts[rows] + depth].astype(np.uint64)
        order = np.lexsort((letter, ties))
        rows, ties, letter = rows[order], ties[order], letter[order]
        new = np.concatenate([[True], (ties[1:] != ties[:-1]) | (letter[1:] != letter[:-1])]) if len(rows) else np.empty(0, bool)
        ties = np.cumsum(new)
        keep = np.bincount(ties)[ties] > 1 if len(rows) else new
        rows, ties = rows[keep], ties[keep]
    out[rows] = ties
    return out


def _compare(table: pa.Table, n: int) -> pa.RecordBatch:
    """Runs of repeated strings in one sorted chunk, and digests of the new strings at its ends."""
    known = table.column("known").to_numpy()
    doc, start, end = (table.column(c).to_numpy() for c in ("doc_id", "start", "end"))
    rows = np.flatnonzero(~known)
    text = pc.binary_join_element_wise(table.column("before"), table.column("suffix"), b"").combine_chunks().take(pa.array(rows))
    lead = pc.binary_length(table.column("before")).to_numpy()[rows]
    cuts = np.frombuffer(text.buffers()[1], np.int32)[: len(rows) + 1].astype(np.int64)
    data = np.frombuffer(text.buffers()[2], np.uint8)[: cuts[-1]] if len(rows) else np.empty(0, np.uint8)
    at = cuts[:-1]
    anchor = span_hashes(data, at + lead, at + lead + n // 3)
    whole = span_hashes(data, at, cuts[1:]) + lead.astype(np.uint64)
    # Rows are sorted by text, id and start, so the first of equal rows is the earliest.
    new = np.concatenate([[True], whole[1:] != whole[:-1]]) if len(rows) else np.empty(0, bool)
    found = [(doc[known], start[known], end[known]), (doc[rows[~new]], start[rows[~new]], end[rows[~new]])]

    some = np.flatnonzero(new)
    _, group, size = np.unique(anchor[some], return_inverse=True, return_counts=True)
    outer = np.zeros(len(some), dtype=bool)
    if len(some):
        outer = (anchor[some] == anchor[0]) | (anchor[some] == anchor[-1])
    use = (size[group] > 1) | outer
    some, group, outer = some[use], group[use], outer[use]
    width = end[rows[some]] - start[rows[some]]
    row, step = np.repeat(np.arange(len(some)), width), ragged(width)
    places = at[some][row] + step
    ids, begin = doc[rows[some]][row], start[rows[some]][row] + step
    equal = multikey_groups(data, places, group[row] * n + lead[some][row] - step, n)
    order = np.lexsort((begin, ids, equal))
    repeated = np.zeros(len(places), dtype=bool)
    repeated[order[1:]] = (equal[order[1:]] == equal[order[:-1]]) & (equal[order[1:]] >= 0)
    runs = np.flatnonzero(repeated)
    if len(runs):
        cut = np.flatnonzero(np.concatenate([[True], (np.diff(runs) != 1) | (row[runs[1:]] != row[runs[:-1]])]))
        last = runs[np.append(cut[1:], len(runs)) - 1]
        found.append((ids[runs[cut]], begin[runs[cut]], begin[last] + 1))
    ends = np.flatnonzero(outer[row] & ~repeated)
    found.append((ids[ends], begin[ends], begin[ends] + 1))
    digests = [span_hashes(data, places[ends], places[ends] + n, seed).view(np.int64) for seed in (1, 2)]
    columns = [np.concatenate(x).astype(np.int64) for x in zip(*found, strict=True)]
    blank = len(columns[0]) - len(ends)
    mask = np.arange(len(columns[0])) < blank
    hashes = [pa.array(np.concatenate([np.zeros(blank, np.int64), d]), mask=mask) for d in digests]
    return pa.record_batch([*map(pa.array, columns), *hashes], names=["doc_id", "start", "end", "h1", "h2"])


def _chunks(batches, strings: int) -> Iterator[pa.Table]:
    """Sorted rows in bounded groups: up to about ``strings`` strings, or as many times 64 bytes of text."""
    held, count, size = [], 0, 0
    step = max(1, min(1000, strings // 50))
    for batch in batches:
        for at in range(0, batch.num_rows, step):
            part = batch.slice(at, step)
            held.append(part)
            count += pc.sum(pc.subtract(part.column("end"), part.column("start"))).as_py()
            size += sum(pc.sum(pc.binary_length(part.column(c))).as_py() for c in ("suffix", "before"))
            if count >= strings or size >= 64 * strings:
                yield pa.Table.from_batches(held)
                held, count, size = [], 0, 0
    if held:
        yield pa.Table.from_batches(held)


def repeated_strings(docs: DataFrame, n: int = 100, cells: int = 1 << 27, chunk: int = 400_000) -> DataFrame:
    """Where strings of ``n`` bytes start that also start earlier: ``doc_id``, ``start`` and exclusive ``end`` of each run of starts.

    A task compares about ``chunk`` strings at a time; each chunk is a range of its own.
    """
    docs = docs.select("doc_id", "text").where("doc_id IS NOT NULL")
    keys = ["suffix", "before", "doc_id", "start"]

    def compare(batches):
        for table in _chunks(batches, chunk):
            yield _compare(table, n)

    sorted_runs = _suffixes(docs, n, cells).repartitionByRange(*keys).sortWithinPartitions(*keys)
    found = stash(sorted_runs.mapInArrow(compare, "doc_id long, start long, end long, h1 long, h2 long"), "runs")
    ends = found.where("h1 IS NOT NULL")
    first = ends.groupBy("h1", "h2").agg(F.min(F.struct("doc_id", "start")).alias("first"), F.count("*").alias("size")).where("size > 1")
    across = ends.join(first, ["h1", "h2"]).where("struct(doc_id, start) <> first")
    return found.where("h1 IS NULL").select("doc_id", "start", "end").union(across.select("doc_id", "start", "end"))


def remove_repeated_strings(docs: DataFrame, n: int = 100, digest: bool = False, **options) -> DataFrame:
    """Take every byte out that lies in an ``n``-byte string which also starts earlier.

    Returns ``doc_id``, ``n_bytes``, ``n_removed``, ``n_spans`` (maximal removed
    runs) and the remaining bytes as ``kept``, or their SHA-256 as
    ``kept_sha256``.  The rest may end within a character, so it is binary.  A
    null text is empty.  Rows without an id are left out; ids must be unique.
    """
    runs = repeated_strings(docs, n, **options).groupBy("doc_id").agg(F.collect_list("start").alias("starts"), F.collect_list("end").alias("ends"))
    joined = docs.select("doc_id", "text").where("doc_id IS NOT NULL").join(runs, "doc_id", "left")

    def rewrite(batches):
        for batch in batches:
            for part, data, offsets in pieces(batch):
                lists = part.column(2)
                base = np.repeat(offsets[:-1], lists.value_lengths().fill_null(0).to_numpy(zero_copy_only=False))
                edge = np.zeros(len(data) + 1, dtype=np.int64)
                np.add.at(edge, lists.flatten().to_numpy() + base, 1)
                np.add.at(edge, part.column(3).flatten().to_numpy() + base + n - 1, -1)
                gone = np.cumsum(edge[:-1]) > 0
                begins = gone & ~np.concatenate([[False], gone[:-1]])[: len(gone)]
                full = offsets[:-1][np.diff(offsets) > 0]
                begins[full] = gone[full]
                sums = [np.concatenate([[0], np.cumsum(x)]) for x in (gone, begins)]
                removed, spans = (np.diff(x[offsets]) for x in sums)
                kept = data[~gone]
                cuts = (offsets - sums[0][offsets]).tolist()
                rest = [kept[a:b].tobytes() for a, b in zip(cuts[:-1], cuts[1:], strict=True)]
                last = pa.array([hashlib.sha256(x).hexdigest() for x in rest]) if digest else pa.array(rest, pa.binary())
                yield pa.record_batch([part.column(0), pa.array(np.diff(offsets)), pa.array(removed), pa.array(spans), last], names=["doc_id", "n_bytes", "n_removed", "n_spans", name])

    name = "kept_sha256" if digest else "kept"
    return joined.select("doc_id", "text", "starts", "ends").mapInArrow(
        rewrite, f"doc_id long, n_bytes long, n_removed long, n_spans long, {name} {'string' if digest else 'binary'}"
    )
