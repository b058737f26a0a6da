"""Secrets in texts: fixed patterns, and formats learned from what they find.

The patterns label credentials throughout the corpus.  A probabilistic
automaton is inferred from each kind of credential and another from ordinary
tokens.  Then every token of eight characters or more is scored, and those that
a credential format accepts and fits clearly better than ordinary text are
reported too.
"""

from __future__ import annotations

import math
import re
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barmart.llm.stash import stash
from barmart.llm.string_automata import SHAPE, FormatAutomaton
from barmart.llm.textbytes import Texts, Words, map_texts, separators, span_hashes

KINDS = ("assign", "access", "hex", "learned")
ASSIGN = re.compile(rb"""(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE)
ACCESS = re.compile(rb"AKIA[A-Z0-9]+")
SHORTEST = 8
#: Evidence, in characters, that a shorter token must bring all the same.
_LEAST_EVIDENCE = 17
_KNOWN_SHAPES = 200_000

_HEX = ~separators((0x30, 0x39), (0x61, 0x66))
_TOKEN = ~separators((0x30, 0x39), (0x41, 0x5A), (0x61, 0x7A), *((ord(c), ord(c)) for c in "+/_.=-"))


def _runs(texts: Texts, split: np.ndarray, least: int) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of the maximal runs of at least ``least`` allowed bytes, none of which crosses documents."""
    words = Words(texts, split)
    long = words.ends - words.starts >= least
    return words.starts[long], words.ends[long]


@dataclass
class _Scan:
    """Pattern matches (start, end, kind, credential) and all long tokens of some documents, in byte places of the whole group."""

    matches: list[tuple[int, int, int, bytes]]
    starts: np.ndarray
    ends: np.ndarray
    #: Whether a match covers the whole token, or a part of it.
    covered: np.ndarray
    touched: np.ndarray


def _scan(texts: Texts) -> _Scan:
    data, offsets = texts.data, texts.offsets.tolist()
    matches = [(a, b, 2, data[a:b].tobytes()) for a, b in zip(*map(np.ndarray.tolist, _runs(texts, _HEX, 32)), strict=True)]
    signs = np.searchsorted(np.flatnonzero((data == ord("=")) | (data == ord(":"))), offsets)
    for i, at in enumerate(offsets[:-1]):
        text = texts.text(i)
        if signs[i] < signs[i + 1]:
            matches += [(at + m.start(), at + m.end(), 0, m[1]) for m in ASSIGN.finditer(text) if len(m[1]) >= 8]
        if b"AKIA" in text:
            matches += [(at + m.start(), at + m.end(), 1, m[0]) for m in ACCESS.finditer(text) if len(m[0]) >= 16]
    matches.sort(key=lambda m: (m[0], m[2]))
    starts, ends = _runs(texts, _TOKEN, SHORTEST)
    first = np.array([m[0] for m in matches], dtype=np.int64)
    reach = np.concatenate([[-1], np.maximum.accumulate(np.array([m[1] for m in matches], dtype=np.int64))])
    covered = reach[np.searchsorted(first, starts, side="right")] >= ends
    touched = reach[np.searchsorted(first, ends, side="left")] > starts
    return _Scan(matches, starts, ends, covered, touched)


def learn_formats(docs: DataFrame, sample: int = 500, longest: int = 200) -> dict[str, FormatAutomaton]:
    """An automaton for each kind of credential and one for ordinary tokens (key ``""``).

    Each learns from a sample: at most ``sample`` different strings of up to
    ``longest`` characters, those with the smallest hashes.  Where a key stands
    inside a longer token, as after a prefix, the whole token is an example too.
    """

    def step(texts: Texts) -> pa.RecordBatch:
        found, rows = _scan(texts), []
        keyed = np.flatnonzero(found.touched & ~found.covered)
        at = np.searchsorted(found.starts[keyed], [m[0] for m in found.matches], side="right") - 1
        values = {kind: set() for kind in range(3)}
        for (start, end, kind, value), k in zip(found.matches, at.tolist(), strict=True):
            values[kind].add(value)
            if kind and k >= 0 and end <= found.ends[keyed[k]]:
                values[kind].add(texts.data[found.starts[keyed[k]] : found.ends[keyed[k]]].tobytes())
        for kind, strings in values.items():
            strings = [v for v in strings if len(v) <= longest]
            ends = np.cumsum([len(v) for v in strings], dtype=np.int64)
            ranks = span_hashes(np.frombuffer(b"".join(strings), np.uint8), np.concatenate([[0], ends[:-1]]).astype(np.int64), ends) if strings else []
            rows += [(KINDS[kind], int(r >> np.uint64(1)), v.decode()) for r, v in sorted(zip(ranks, strings))[:sample]]
        plain = np.flatnonzero(~found.touched & (found.ends - found.starts <= longest))
        ranks, one = np.unique(span_hashes(texts.data, found.starts[plain], found.ends[plain]), return_index=True)
        rows += [("", int(r >> np.uint64(1)), texts.data[found.starts[k] : found.ends[k]].tobytes().decode()) for r, k in zip(ranks[:sample], plain[one[:sample]])]
        return pa.record_batch([pa.array([x[i] for x in rows], t) for i, t in enumerate((pa.string(), pa.int64(), pa.string()))], names=["kind", "rank", "value"])

    # The first of each batch are enough, as the first of all are among them.
    least = stash(map_texts(docs, step, "kind string, rank long, value string").distinct(), "credentials")
    formats = {}
    for kind in ("", *KINDS[:3]):
        rows = least.where(F.col("kind") == kind).orderBy("rank", "value").limit(sample).select("value").toArrow()
        if rows.num_rows:
            formats[kind] = FormatAutomaton(rows.column(0).to_pylist())
    return formats


def find_secrets(docs: DataFrame, formats: dict[str, FormatAutomaton], margin: float = 0.5) -> DataFrame:
    """``doc_id`` and ``spans``: kind, start and exclusive end in characters, in order.

    Kind ``learned`` marks tokens of 8 characters or more that no pattern match
    covers whole, where the best credential format is likelier than ordinary
    text by ``margin`` bits a character; tokens under 16 characters need as many
    bits as one of 16.  Nothing is learned from a corpus without pattern matches
    or without ordinary tokens.  A null text has no spans.
    """
    shared = docs.sparkSession.sparkContext.broadcast(formats)
    judged: dict[str, bool] = {}  # each task fills its own; few shapes make up most tokens

    def is_secret(shape: str) -> bool:
        if shape not in judged:
            if len(judged) >= _KNOWN_SHAPES:
                judged.clear()
            fits = max((a.likelihood(shape) for kind, a in shared.value.items() if kind and a.accepts(shape)), default=-math.inf)
            size = len(shape) + 1
            judged[shape] = (fits - shared.value[""].likelihood(shape)) * size > margin * max(size, _LEAST_EVIDENCE)
        return judged[shape]

    def step(texts: Texts) -> pa.RecordBatch:
        found = _scan(texts)
        marks = [(a, b, kind) for a, b, kind, _ in found.matches]
        if "" in shared.value and len(shared.value) > 1:
            left = np.flatnonzero(~found.covered)
            _, one, same = np.unique(span_hashes(texts.data, found.starts[left], found.ends[left]), return_index=True, return_inverse=True)
            different = zip(found.starts[left[one]].tolist(), found.ends[left[one]].tolist(), strict=True)
            secret = np.array([is_secret(texts.data[a:b].tobytes().decode().translate(SHAPE)) for a, b in different], dtype=bool)
            left = left[secret[same]]
            marks += [(a, b, 3) for a, b in zip(found.starts[left].tolist(), found.ends[left].tolist(), strict=True)]
        spans: list[list[dict]] = [[] for _ in range(len(texts))]
        if marks:
            marks.sort(key=lambda x: (x[0], x[2], x[1]))
            before = np.concatenate([[0], np.cumsum((texts.data & 0xC0) != 0x80)])
            doc = np.searchsorted(texts.offsets, [m[0] for m in marks], side="right") - 1
            for d, base, (a, b, kind) in zip(doc.tolist(), before[texts.offsets[doc]].tolist(), marks, strict=True):
                spans[d].append({"kind": KINDS[kind], "start": int(before[a]) - base, "end": int(before[b]) - base})
        return pa.record_batch([texts.column, pa.array(spans, _SPANS)], names=["doc_id", "spans"])

    return map_texts(docs, step, "doc_id long, spans array<struct<kind:string,start:long,end:long>>")


_SPANS = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))


def secret_summary(docs: DataFrame, formats: dict[str, FormatAutomaton] | None = None) -> DataFrame:
    """Counts of pattern matches by kind, a digest of their places, and all spans as text, per document."""
    found = find_secrets(docs, learn_formats(docs) if formats is None else formats)
    spans = F.col("spans")
    count = lambda kind: F.size(F.filter(spans, lambda s: s.kind == kind)).cast("long").alias(f"n_{kind}")
    text = lambda part: F.array_join(F.transform(part, lambda s: F.concat_ws(":", s.kind, s.start, s.end)), ",")
    return found.select(
        "doc_id",
        count("assign"),
        count("access"),
        count("hex"),
        F.sha2(text(F.filter(spans, lambda s: s.kind != "learned")), 256).alias("base_sha256"),
        text(spans).alias("spans"),
    )
