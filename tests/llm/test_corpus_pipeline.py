"""The whole pipeline against plain Python on a small made-up corpus."""

import os
import random

import pytest

import corpus_pipeline
from barmart.llm.packing import LENGTH
from tests.llm.rows import SCHEMA
from tests.llm.test_decontamination import expected as benchmark_words

BENCH = [(i, " ".join(f"b{i}x{k}" for k in range(14))) for i in range(5)]


def corpus():
    """Texts with a made-up insult (toxic), copies, near copies and benchmark passages."""
    rng, rows, toxic = random.Random(11), [], {}
    for i in range(700):
        words = [f"w{rng.randrange(4000)}" for _ in range(rng.randint(40, 90))]
        if rng.random() < 0.3:
            words[rng.randrange(len(words))] = "zorgish"
        elif rng.random() < 0.1:
            words[10:10] = BENCH[i % 5][1].split()[2:13]
        rows.append((i, " ".join(words)))
        toxic[i] = "zorgish" in words
    for i in range(700, 800):
        words = rows[rng.randrange(700)][1].split()
        if i % 2:
            words[-1] = "changed"
        rows.append((i, " \n ".join(words)))
        toxic[i] = "zorgish" in words
    rows += [(900, None), (901, ""), (902, "short one")]
    return rows, toxic


def shingles(text):
    words = (text or "").lower().split()
    return {tuple(words[k : k + 5]) for k in range(max(1, len(words) - 4))} if words else set()


def plain(rows, toxic):
    """What each filtering stage keeps."""
    kept = {i: t for i, t in rows if not toxic.get(i)}
    yield set(kept)
    first = {}
    for i, t in sorted(kept.items()):
        first.setdefault(" ".join((t or "").split()), i)
    kept = {i: kept[i] for i in first.values()}
    yield set(kept)
    sets, root = {i: shingles(t) for i, t in kept.items()}, {i: i for i in kept}
    for i in sorted(kept):
        for j in sorted(kept):
            if j < i and sets[i] and sets[j] and 100 * len(sets[i] & sets[j]) >= 75 * len(sets[i] | sets[j]):
                low, high = sorted((root[i], root[j]))
                root = {k: low if r == high else r for k, r in root.items()}
    kept = {i: t for i, t in kept.items() if root[i] == i}
    yield set(kept)
    yield {i for i, found in benchmark_words(list(kept.items()), BENCH, 10).items() if not found[1]}


def test_every_stage_keeps_what_it_should(spark, scratch):
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")
    rows, toxic = corpus()
    spark.createDataFrame([(i, t, "en", "s", 1) for i, t in rows], SCHEMA).repartition(4).write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame([(i, 1, int(t)) for i, t in toxic.items()], "doc_id long, quality int, toxic int").write.parquet(f"{scratch}/labels.parquet")
    spark.createDataFrame(BENCH, "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")
    docs = spark.read.parquet(f"{scratch}/documents.parquet")
    columns = docs.columns
    for (name, stage), want in zip(corpus_pipeline.STAGES, plain(rows, toxic), strict=False):
        docs = corpus_pipeline.stash(stage(spark, docs, scratch), "stage")
        assert docs.columns == columns and sorted(r.doc_id for r in docs.select("doc_id").collect()) == sorted(want), name
    placed = corpus_pipeline.run(spark, scratch).collect()
    assert {r.doc_id for r in placed} == want and all(r.offset + r.length <= LENGTH for r in placed)
