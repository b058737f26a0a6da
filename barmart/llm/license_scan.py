"""Licence notices, found by matching template markup.

Each template becomes an automaton over words: fixed words must follow each
other exactly, optional regions can be skipped, and replaceable regions take a
bounded number of words of any kind.  It starts only where a document holds a
pair of words with which the template can begin.
"""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barmart.llm.license_templates import LICENSES, NOTICES, PHRASES
from barmart.llm.textbytes import PUNCTUATION, Texts, Words, map_texts, text_array

_MARKUP = re.compile(r"<<(.*?)>>", re.DOTALL)


def word_hashes(text: str) -> list[int]:
    """The hashes of a text's lower-cased words."""
    data, offsets = text_array(pa.array([text]))
    return Words(Texts(None, data, offsets), PUNCTUATION, lower=True).hashes().tolist()


class Automaton:
    """States joined by words; ``None`` stands for any word."""

    def __init__(self, template: str):
        self.moves: list[list[tuple[int | None, int]]] = [[]]
        self.skips: list[list[int]] = [[]]
        open_regions, state = [], 0
        for i, part in enumerate(_MARKUP.split(template)):
            if i % 2 == 0:
                for word in word_hashes(part):
                    state = self._add(state, word)
            elif part.startswith("var"):
                before = [state]
                for _ in range(int(part.partition("max=")[2])):
                    state = self._add(state, None)
                    before.append(state)
                for x in before[:-1]:
                    self.skips[x].append(state)
            elif part == "beginOptional":
                open_regions.append(state)
            elif part == "endOptional":
                self.skips[open_regions.pop()].append(state)
            else:
                raise ValueError(f"unknown markup: {part}")
        if open_regions:
            raise ValueError("an optional region is not closed")
        self.final = state
        self.begin = self._closed({0})

    def _add(self, state: int, word: int | None) -> int:
        self.moves.append([])
        self.skips.append([])
        self.moves[state].append((word, len(self.moves) - 1))
        return len(self.moves) - 1

    def _closed(self, states: set[int]) -> frozenset[int]:
        todo, out = list(states), set(states)
        while todo:
            for x in self.skips[todo.pop()]:
                if x not in out:
                    out.add(x)
                    todo.append(x)
        return frozenset(out)

    def step(self, states: frozenset[int], word: int) -> frozenset[int]:
        return self._closed({to for x in states for by, to in self.moves[x] if by is None or by == word})

    def openings(self) -> set[tuple[int, int]]:
        """The pairs of words with which a match can begin; templates begin with two fixed words."""
        firsts = {w for x in self.begin for w, _ in self.moves[x]}
        pairs = {(a, b) for a in firsts for x in self.step(self.begin, a) for b, _ in self.moves[x]}
        if any(None in p for p in pairs) or self.final in self.begin:
            raise ValueError("a template must begin with two fixed words")
        return pairs

    def match(self, words: list[int]) -> int:
        """Length of the shortest accepted run of words from the start, or 0."""
        states = self.begin
        for i, word in enumerate(words):
            states = self.step(states, word)
            if self.final in states:
                return i + 1
            if not states:
                return 0
        return 0

    @property
    def longest(self) -> int:
        return len(self.moves)


def license_notices(
    docs: DataFrame,
    phrases: dict[str, str] = PHRASES,
    licenses: dict[str, list[str]] = LICENSES,
    notices: dict[str, list[str]] = NOTICES,
) -> DataFrame:
    """Licence phrases and template matches of each document.

    Returns ``doc_id``, ``n_words``, ``phrases`` (label and first word number
    of every place where a phrase stands) and ``notices`` (label, start and
    exclusive end of every template match, ``whole`` for that of a whole
    licence).  Case and punctuation don't count; a null text has no words.
    """
    wanted = [(label, np.array(word_hashes(text), np.uint64)) for text, label in phrases.items()]
    automata = [(label, Automaton(text), group is licenses) for group in (licenses, notices) for label, texts in group.items() for text in texts]
    openings = [sorted(a.openings()) for _, a, _ in automata]

    def step(texts: Texts) -> pa.RecordBatch:
        words = Words(texts, PUNCTUATION, lower=True)
        hashes = words.hashes()
        room = np.repeat(words.first[1:], words.counts) - np.arange(len(words))
        base, matches = [[] for _ in range(len(texts))], [[] for _ in range(len(texts))]
        known: dict[int, np.ndarray] = {}

        def places(run) -> np.ndarray:
            """Where a run of words stands within one document."""
            if int(run[0]) not in known:
                known[int(run[0])] = np.flatnonzero(hashes == np.uint64(run[0]))
            at = known[int(run[0])]
            at = at[room[at] >= len(run)]
            for j in range(1, len(run)):
                at = at[hashes[at + j] == np.uint64(run[j])]
            return at

        def located(at):
            doc = np.searchsorted(words.first, at, side="right") - 1
            return zip(doc.tolist(), at.tolist(), (at - words.first[doc]).tolist(), strict=True)

        for label, run in wanted:
            for d, _, start in located(places(run)):
                base[d].append({"label": label, "start": start})
        for (label, automaton, whole), pairs in zip(automata, openings, strict=True):
            for pair in pairs:
                for d, at, start in located(places(pair)):
                    size = automaton.match(hashes[at : min(at + automaton.longest, words.first[d + 1])].tolist())
                    if size:
                        matches[d].append({"label": label, "start": start, "end": start + size, "whole": whole})
        return pa.record_batch(
            [texts.column, pa.array(words.counts.astype(np.int64)), pa.array(base, _PLACES), pa.array(matches, _SPANS)],
            names=["doc_id", "n_words", "phrases", "notices"],
        )

    return map_texts(
        docs, step, "doc_id long, n_words long, phrases array<struct<label:string,start:long>>, notices array<struct<label:string,start:long,end:long,whole:boolean>>"
    )


_PLACES = pa.list_(pa.struct([("label", pa.string()), ("start", pa.int64())]))
_SPANS = pa.list_(pa.struct([("label", pa.string()), ("start", pa.int64()), ("end", pa.int64()), ("whole", pa.bool_())]))


def license_summary(docs: DataFrame) -> DataFrame:
    """One row per document with its licence labels and a score.

    The score is 1 for a whole licence, 0.75 for a notice that names one, 0.5
    where only a phrase was found, and else 0.
    """
    found = license_notices(docs)
    phrase, notice = F.col("phrases.label"), F.col("notices.label")
    joined = lambda labels: F.array_join(F.array_sort(F.array_distinct(labels)), ",")
    return found.select(
        "doc_id",
        "n_words",
        F.size("phrases").cast("long").alias("n_base"),
        F.array_min("phrases.start").alias("first_word"),
        F.array_max("phrases.start").alias("last_word"),
        joined(phrase).alias("base_labels"),
        joined(F.concat(phrase, notice)).alias("labels"),
        F.when(F.exists("notices", lambda n: n["whole"]), 1.0).when(F.size("notices") > 0, 0.75).when(F.size("phrases") > 0, 0.5).otherwise(0.0).alias("score"),
    )
