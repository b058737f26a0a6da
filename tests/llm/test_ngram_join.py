import random
import re

import pytest

from barmart.llm import ngram_join
from barmart.llm.components import connected_components
from barmart.llm.ngram_join import near_duplicates, one_of_each_group
from tests.llm.rows import SCHEMA, frame, texts

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def expected(rows, n=5, percent=75):
    sets = {}
    for i, t in rows:
        w = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
        sets[i] = {tuple(w[k : k + n]) for k in range(len(w) - n + 1)} if len(w) >= n else {tuple(w)} - {()}
    root = {i: i for i in sets}

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    ids = sorted(sets)
    for k, i in enumerate(ids):
        for j in ids[k + 1 :]:
            both = len(sets[i] & sets[j])
            if both and 100 * both >= percent * len(sets[i] | sets[j]):
                a, b = sorted((find(i), find(j)))
                root[b] = a
    return {i: (len(sets[i]), find(i)) for i in ids}


def edited(seed):
    """Made-up texts in chains of small edits around the threshold."""
    rng, rows = random.Random(seed), []
    for family in range(12):
        words = [f"{rng.choice('abcdefgh')}{rng.randint(0, 400)}" for _ in range(rng.choice([6, 40, 150, 400]))]
        for k in range(12):
            copy = list(words)
            for _ in range(rng.randint(0, max(1, len(words) // 30))):
                copy[rng.randrange(len(copy))] = "X" + str(rng.random())
            rows.append((family * 20 + k * 300, " ".join(copy)))
            if rng.random() < 0.4:
                words = copy
    return rows


@pytest.mark.parametrize("rows", [texts(), edited(1), edited(2)], ids=["odd rows", "chains", "more chains"])
def test_same_groups_as_comparing_all_pairs(spark, rows):
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in near_duplicates(frame(spark, rows)).collect()}
    assert got == expected(rows)


def test_same_groups_when_tiles_are_cut_into_blocks(spark, monkeypatch):
    monkeypatch.setattr(ngram_join, "_BLOCK", 3 * ngram_join._DOCUMENT)
    rows = edited(3)
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in near_duplicates(frame(spark, rows)).collect()}
    assert got == expected(rows)


def test_a_large_tile_meets_in_bounded_blocks_without_losing_a_pair(spark, monkeypatch):
    monkeypatch.setattr(ngram_join, "_BLOCK", 20 * ngram_join._DOCUMENT)
    docs = {i: (0 if i < 200 else i // 3 * 3, 60 + i * 7 % 90) for i in range(260)}
    tiles = spark.createDataFrame([(5, i, group) for i, (group, _) in docs.items()], "key long, doc_id long, component_id long")
    sizes = spark.createDataFrame([(i, n) for i, (_, n) in docs.items()], "doc_id long, n long")
    meetings = {}
    for r in ngram_join._meetings(tiles, sizes, 75).collect():
        meetings.setdefault(r.meeting, []).append((r.doc_id, r.side))
    assert max(map(len, meetings.values())) < 80
    met = [(min(a, b), max(a, b)) for rows in meetings.values() for a, s in rows for b, t in rows if a < b and (s != t or s == 2)]
    assert len(met) == len(set(met))
    close = {(a, b) for a, (g, n) in docs.items() for b, (h, m) in docs.items() if a < b and g != h and 4 * min(n, m) >= 3 * max(n, m)}
    assert close <= set(met)


def test_filter_keeps_one_of_each_group(spark):
    rows = texts()
    kept = one_of_each_group(frame(spark, rows))
    assert kept.columns == frame(spark, rows).columns
    assert {r.doc_id for r in kept.collect()} == {i for i, (_, c) in expected(rows).items() if i == c}
    assert near_duplicates(spark.createDataFrame([], SCHEMA)).collect() == []


def test_components_of_a_long_chain(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(1, 200)] + [(500, 501)], "a long, b long")
    got = {r.doc_id: r.component_id for r in connected_components(links).collect()}
    assert got == {i: 1 for i in range(1, 201)} | {500: 500, 501: 500}
