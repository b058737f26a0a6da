import random
import zlib

from barmart.llm.language_id import identify, train
from tests.llm.rows import SCHEMA

# Made-up languages: each builds its words from its own syllables, and some words are common to all.
SYLLABLES = {"aa": ["ba", "ko", "lu", "ñe"], "bb": ["str", "ik", "on", "äd"], "cc": ["ши", "ба", "ло", "ке"]}


def sample(n=900, seed=1):
    rng, rows = random.Random(seed), []
    for i in range(n):
        lang = rng.choice(list(SYLLABLES))
        words = ["".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 6))) for _ in range(rng.randint(2, 30))] + ["taxi"] * rng.randint(0, 2)
        rng.shuffle(words)
        rows.append((i, rng.choice([" ", ", ", " 7 "]).join(words).capitalize(), lang, "s", 1))
    return rows


def test_held_out_texts_and_odd_rows(spark):
    rows = sample()
    odd = [(9000, None, "aa", "s", 0), (9001, "", "bb", "s", 0), (9002, "12 -- €", None, "s", 0), (9003, "BAKOLU " * 30_000, None, "s", 0),
           (9004, "語", None, "s", 0), (None, "strikon", "bb", "s", 0), (5, "baba", "aa", "s", 0), (9005, "ikononikstr", None, "s", 0)]
    docs = spark.createDataFrame(rows + odd, SCHEMA).repartition(4)
    model = train(docs)
    got = identify(docs, model).collect()
    assert len(got) == len(rows) + len(odd) and all(0 <= r.score <= 1 for r in got)
    found = {r.doc_id: r.lang_pred for r in got}
    unseen = [r for r in rows if zlib.crc32(str(r[0]).encode()) % 5 == 0]
    assert sum(found[r[0]] == r[2] for r in unseen) / len(unseen) > 0.99
    assert [found[i] for i in (9000, 9001, 9002)] == ["und"] * 3
    assert (found[9003], found[None], found[9005]) == ("aa", "bb", "bb") and found[9004] in SYLLABLES


def test_counts_equal_a_plain_count(spark):
    docs = [(1, "Ab ab, cd", "x"), (2, "ab éf éf", "y"), (3, "cd cd zz", "y"), (4, "gone gone", None)]
    held = [i for i, *_ in docs if zlib.crc32(str(i).encode()) % 5 == 0]
    assert held == []
    model = train(spark.createDataFrame(docs, "doc_id long, text string, lang string"))
    keys, scores = model.tables[0]
    assert model.languages == ["x", "y"] and len(keys) == 3  # ab 3, cd 3, éf 2; zz stands once
    assert sorted(round(float(s), 3) for s in scores[:, 0]) == sorted(round(x, 3) for x in (-0.405, -1.099, -2.708))


def test_nothing_to_learn_from(spark):
    docs = spark.createDataFrame([(1, "some words", None, "s", 1), (2, None, "aa", "s", 1)], SCHEMA)
    assert {(r.lang_pred, r.score) for r in identify(docs, train(docs)).collect()} == {("und", 0.0)}
    assert identify(docs.limit(0), train(docs.limit(0))).collect() == []
