"""Language of each text from its words, with character n-grams for unseen ones.

A word seen in training scores each language by its log frequency there.  Any
other word falls back to its five-character pieces, then to shorter ones until
some are known.  The language with the best sum over all words wins.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barmart.llm.textbytes import Texts, map_texts, pieces, ragged, separators, span_hashes, text_array

UNDETERMINED = "und"
LONGEST = 5
_SPACE = separators((0x20, 0x20))
#: What a language scores where it never had the word or piece, in place of log 0: less than one case in its share.
_UNSEEN = np.log(0.2)


def held_out(doc_id: Column) -> Column:
    """True for the fifth of all ids that is never learned from."""
    return F.crc32(doc_id.cast("string")) % 5 == 0


class _Letters:
    """The words of some texts in lower case, one space before and after each."""

    def __init__(self, texts: Texts):
        column = pa.LargeStringArray.from_buffers(len(texts), pa.py_buffer(texts.offsets), pa.py_buffer(np.ascontiguousarray(texts.data)))
        words = pc.replace_substring_regex(pc.utf8_lower(column), r"[^\p{L}\p{M}]+", " ")
        empty, space = pa.scalar("", words.type), pa.scalar(" ", words.type)
        self.data, self.offsets = text_array(pc.binary_join_element_wise(empty, words, empty, space))
        inside = ~_SPACE[self.data]
        turns = np.flatnonzero(np.diff(inside.astype(np.int8), prepend=0, append=0))
        self.starts, self.ends = turns[::2], turns[1::2]
        self.doc = np.searchsorted(self.offsets, self.starts, side="right") - 1
        self.characters = np.append(np.flatnonzero((self.data & 0xC0) != 0x80), len(self.data))

    def hashes(self) -> np.ndarray:
        return span_hashes(self.data, self.starts, self.ends)

    def pieces(self, words: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
        """Every run of ``n`` characters of the given words and the spaces around them: place in ``words``, hash."""
        edge = int(n > 1)  # a space alone tells nothing
        first = np.searchsorted(self.characters, self.starts[words]) - edge
        room = np.maximum(np.searchsorted(self.characters, self.ends[words]) + edge - first - n + 1, 0)
        at = np.repeat(first, room) + ragged(room)
        return np.repeat(np.arange(len(words)), room), span_hashes(self.data, self.characters[at], self.characters[at + n], seed=n)


@dataclass
class LanguageModel:
    """Log frequencies by language: ``tables[0]`` of words, ``tables[n]`` of n-character pieces, as sorted hashes and rows."""

    languages: list[str]
    prior: np.ndarray
    tables: list[tuple[np.ndarray, np.ndarray]]

    def look_up(self, n: int, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Which hashes are known, and the scores of those."""
        known, scores = self.tables[n]
        if not len(known):
            return np.zeros(len(hashes), bool), scores
        at = np.minimum(np.searchsorted(known, hashes), len(known) - 1)
        seen = known[at] == hashes
        return seen, scores[at[seen]]

    def margins(self, texts: Texts) -> tuple[np.ndarray, np.ndarray]:
        """Each text's log score by language, and whether it has a letter."""
        words = _Letters(texts)
        total = np.tile(self.prior, (len(texts), 1))
        seen, scores = self.look_up(0, words.hashes())
        _add(total, words.doc[seen], scores)
        left = np.flatnonzero(~seen)
        for n in range(LONGEST, 0, -1):
            place, hashes = words.pieces(left, n)
            seen, scores = self.look_up(n, hashes)
            count = np.bincount(place[seen], minlength=len(left))
            mean = np.zeros((len(left), len(self.languages)))
            _add(mean, place[seen], scores)
            hit = count > 0
            _add(total, words.doc[left[hit]], mean[hit] / count[hit, None])
            left = left[~hit]
        return total, np.bincount(words.doc, minlength=len(texts)) > 0


def _add(total: np.ndarray, row: np.ndarray, values: np.ndarray) -> None:
    for j in range(total.shape[1]):
        total[:, j] += np.bincount(row, values[:, j], len(total))


def _count(batches):
    """Words and pieces of training texts with their number, summed over each group of texts."""
    for part in (part for batch in batches for part, *_ in pieces(batch)):
        for language in pc.unique(part.column(1)):
            data, offsets = text_array(part.column(0).filter(pc.equal(part.column(1), language)))
            words = _Letters(Texts(None, data, offsets))
            hashes, first, times = np.unique(words.hashes(), return_index=True, return_counts=True)
            found = [(0, hashes, times)]
            for n in range(1, LONGEST + 1):
                place, runs = words.pieces(first, n)
                runs, at = np.unique(runs, return_inverse=True)
                found.append((n, runs, np.bincount(at, times[place], len(runs)).astype(np.int64)))
            for n, hashes, times in found:
                yield pa.record_batch({
                    "language": pa.array([language.as_py()] * len(hashes), pa.string()),
                    "n": pa.array(np.full(len(hashes), n, np.int32)),
                    "hash": pa.array(hashes.view(np.int64)),
                    "times": pa.array(times),
                })


def train(docs: DataFrame, language: str = "lang", per_language: int = 2_000, size: int = 1 << 17) -> LanguageModel:
    """Learn from up to ``per_language`` texts of each language, chosen by a hash of their ids.

    Held-out ids and rows with a null text or language are left out.  The
    model keeps the ``size`` most frequent words, and as many pieces of each
    length, that occur at least twice.
    """
    known = docs.select("doc_id", F.col(language).alias("language"), "text")
    known = known.where(F.col("text").isNotNull() & F.col("language").isNotNull() & ~held_out(F.col("doc_id")))
    # Ids are chosen without their texts; the limit by rank is applied before the shuffle too.
    order = Window.partitionBy("language").orderBy(F.xxhash64("doc_id"), "doc_id")
    chosen = known.select("doc_id", "language").withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= per_language)
    # ``per_language`` bounds the chosen ids, so sending them to every executor is safe.
    rows = known.join(F.broadcast(chosen.select("doc_id")), "doc_id", "left_semi").select("text", "language")
    counts = rows.mapInArrow(_count, "language string, n int, hash long, times long")
    counts = counts.groupBy("n", "hash", "language").agg(F.sum("times").alias("times"))
    counts = counts.groupBy("n", "hash").agg(F.sum("times").alias("times"), F.collect_list(F.struct("language", "times")).alias("each"))
    place = F.row_number().over(Window.partitionBy("n").orderBy(F.desc("times"), "hash"))
    kept = counts.where("times > 1").withColumn("place", place).where(F.col("place") <= size)
    found = kept.select("n", "hash", F.inline("each")).toArrow()
    names, share = _languages(chosen)
    column = {name: i for i, name in enumerate(names)}
    n, hashes = found.column("n").to_numpy(), found.column("hash").to_numpy().view(np.uint64)
    where = np.array([column[x] for x in found.column("language").to_pylist()], dtype=np.int64)
    times, tables = found.column("times").to_numpy(), []
    for k in range(LONGEST + 1):
        keys, at = np.unique(hashes[n == k], return_inverse=True)
        table = np.zeros((len(keys), len(names)))
        np.add.at(table, (at, where[n == k]), times[n == k])
        total = np.maximum(table.sum(axis=0), 1)
        tables.append((keys, np.where(table > 0, np.log(np.maximum(table, 1)), _UNSEEN) - np.log(total)))
    return LanguageModel(names, np.log(share), tables)


def _languages(chosen: DataFrame) -> tuple[list[str], np.ndarray]:
    rows = sorted((r.language, r["count"]) for r in chosen.groupBy("language").count().collect())
    return [r[0] for r in rows], np.array([r[1] for r in rows]) / max(1, sum(r[1] for r in rows))


def identify(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """``doc_id``, ``lang_pred`` and ``score`` (the language's share of the likelihood, 0 to 1) of every row.

    A text without letters, a null one, or any text under a model that
    learned nothing is ``und`` with score 0.  Ties go to the first language in
    alphabetical order.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def step(texts: Texts) -> pa.RecordBatch:
        model, rows = shared.value, len(texts)
        if not model.languages:
            return pa.record_batch({"doc_id": texts.column, "lang_pred": pa.array([UNDETERMINED] * rows), "score": pa.array(np.zeros(rows))})
        total, lettered = model.margins(texts)
        best = total.argmax(axis=1)
        share = 1 / np.exp(np.maximum(total - total.max(axis=1, keepdims=True), -700)).sum(axis=1)
        return pa.record_batch({
            "doc_id": texts.column,
            "lang_pred": pa.array([model.languages[b] if known else UNDETERMINED for b, known in zip(best, lettered)]),
            "score": pa.array(np.where(lettered, share, 0.0)),
        })

    return map_texts(docs, step, "doc_id long, lang_pred string, score double")
