"""Toxicity scores from a factorization machine over hashed terms.

Besides a weight, every term has a short vector; the product of two terms'
vectors is the weight of their meeting in one text.  So the model learns pairs
such as an insult together with a group, which single weights miss.  Terms are
words and word stems, hashed into a fixed table.  A term counts by how surely
its share of toxic texts differs from the average.  The many others count a
little, so that two of them can tell together what neither tells alone.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barmart.llm.textbytes import PUNCTUATION, Texts, Words, keep_texts, map_texts, mix

BITS = 18
STEMS = (4, 5, 6)
_SURE, _UNSURE = 2.5, 0.04
_SHRINK = 1e-3
_PART = 1 << 20


def _terms(texts: Texts, value: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """The distinct terms of each document, as document and term numbers; ``value`` keeps those above zero."""
    words = Words(texts, PUNCTUATION, lower=True)
    doc, size = words.doc, words.ends - words.starts
    found = []
    for stem in (None, *STEMS):
        at = (mix(words.hashes(stem) + np.uint64(stem or 0)) >> np.uint64(64 - BITS)).astype(np.int64)
        keep = size >= (stem or 0)
        if value is not None:
            keep &= value[at] > 0
        found.append((doc[keep] << BITS) | at[keep])
    keys = np.unique(np.concatenate(found))
    return keys >> BITS, keys & ((1 << BITS) - 1)


@dataclass
class FactorizationMachine:
    bias: float
    value: np.ndarray
    weight: np.ndarray
    vectors: np.ndarray

    def margins(self, row: np.ndarray, term: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
        """The log odds of each of ``n`` texts, and the sums of their terms' vectors."""
        x = self.value[term]
        parts = self.vectors[term] * x[:, None]
        sums = np.stack([np.bincount(row, parts[:, j], n) for j in range(parts.shape[1])], axis=1)
        squares = np.bincount(row, (parts * parts).sum(axis=1), n)
        return self.bias + np.bincount(row, self.weight[term] * x, n) + 0.5 * ((sums * sums).sum(axis=1) - squares), sums

    def score(self, texts: Texts) -> np.ndarray:
        """The probability that each text is toxic."""
        row, term = _terms(texts, self.value)
        return _sigmoid(self.margins(row, term, len(texts))[0])


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -60, 60)))


def fit(first: np.ndarray, term: np.ndarray, label: np.ndarray, factors: int = 4, rate: float = 0.1, seed: int = 0, steps: int = 100_000) -> FactorizationMachine:
    """Train on texts 0, 1, ... with their ``label``; ``term`` holds the terms of text ``i`` from ``first[i]`` to ``first[i + 1]``.

    Training passes over the texts until about ``steps`` have gone by, at least 6 and at most 60 times.
    """
    n, size = len(label), 1 << BITS
    share = (label.sum() + 0.5) / (n + 1)
    # In parts, as counting widens what it counts.
    seen = sum(np.bincount(term[at : at + _PART], minlength=size) for at in range(0, max(1, len(term)), _PART))
    toxic = np.bincount(term[np.repeat(label > 0, np.diff(first))], minlength=size)
    z = (toxic - seen * share) / np.sqrt(seen * share * (1 - share) + 1)
    value = np.where(np.abs(z) > _SURE, np.clip(np.abs(z) / 4, 0, 1), np.where(seen > 0, _UNSURE, 0))
    rng = np.random.default_rng(seed)
    model = FactorizationMachine(float(np.log(share / (1 - share))), value, np.zeros(size), rng.normal(0, 0.05, (size, factors)))
    if not len(term) or label.min() == label.max():
        model.value = np.zeros(size)
        return model
    weight_steps, vector_steps = np.full(size, 1e-2), np.full(size, 1e-2)
    order = np.arange(n)
    for _ in range(min(60, max(6, steps // n))):
        rng.shuffle(order)
        for batch in np.array_split(order, max(1, n // 64)):
            ix = np.concatenate([term[first[i] : first[i + 1]] for i in batch])
            r = np.repeat(np.arange(len(batch)), first[batch + 1] - first[batch])
            margin, sums = model.margins(r, ix, len(batch))
            error, x = _sigmoid(margin) - label[batch], value[ix]
            used, at = np.unique(ix, return_inverse=True)
            g = np.bincount(at, error[r] * x, len(used)) + _SHRINK * model.weight[used]
            weight_steps[used] += g * g
            model.weight[used] -= rate * g / np.sqrt(weight_steps[used])
            pull = (error[r] * x)[:, None] * (sums[r] - model.vectors[ix] * x[:, None])
            g = np.stack([np.bincount(at, pull[:, j], len(used)) for j in range(factors)], axis=1) + _SHRINK * model.vectors[used]
            vector_steps[used] += (g * g).mean(axis=1)
            model.vectors[used] -= rate * g / np.sqrt(vector_steps[used])[:, None]
            model.bias -= rate * error.mean()
    return model


def held_out(doc_id: Column) -> Column:
    """True for the fifth of all ids that is never trained on."""
    return F.crc32(doc_id.cast("string")) % 5 == 0


def train(docs: DataFrame, labels: DataFrame, sample: int = 20_000) -> FactorizationMachine:
    """Fit on at most ``sample`` labelled documents, chosen by a hash of their ids.

    Held-out ids, null labels and null texts are left out.  With no labels, or
    only one kind, every text gets the same score.
    """
    known = labels.where(F.col("toxic").isin(0, 1) & ~held_out(F.col("doc_id"))).groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    chosen = known.orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample)
    # The chosen rows are bounded by ``sample``, so sending them to every executor is safe.
    rows = docs.select("doc_id", "text").where("text IS NOT NULL").join(F.broadcast(chosen), "doc_id")

    def step(batches):
        for batch in batches:
            for i in range(batch.num_rows):
                text = np.frombuffer((batch.column(1)[i].as_py() or "").encode(), np.uint8)
                _, term = _terms(Texts(None, text, np.array([0, len(text)])))
                yield pa.record_batch([batch.column(2).slice(i, 1), pa.array([term.astype(np.int32)], pa.list_(pa.int32()))], names=["toxic", "terms"])

    found = rows.select("doc_id", "text", "toxic").mapInArrow(step, "toxic int, terms array<int>").toArrow()
    label = found.column(0).to_numpy().astype(float)
    if not len(label):
        return FactorizationMachine(-60.0, np.zeros(1 << BITS), np.zeros(1 << BITS), np.zeros((1 << BITS, 1)))
    terms = found.column(1).combine_chunks()
    del found
    return fit(np.concatenate([[0], np.cumsum(terms.value_lengths().to_numpy(), dtype=np.int64)]), terms.flatten().to_numpy(), label)


def score_toxicity(docs: DataFrame, model: FactorizationMachine) -> DataFrame:
    """``doc_id``, ``score`` from 0 to 1 and ``predicted`` (1 from a score of 0.5) of every row.

    Null and empty texts get the score of a text without known terms.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def step(texts: Texts) -> pa.RecordBatch:
        score = shared.value.score(texts)
        return pa.record_batch({"doc_id": texts.column, "score": pa.array(score), "predicted": pa.array((score >= 0.5).astype(np.int32))})

    return map_texts(docs, step, "doc_id long, score double, predicted int")


def without_toxic(docs: DataFrame, model: FactorizationMachine) -> DataFrame:
    """The documents not predicted toxic, with all their columns; rows without an id or with a repeated one are judged alike."""
    shared = docs.sparkSession.sparkContext.broadcast(model)
    return keep_texts(docs, lambda texts: shared.value.score(texts) < 0.5)
