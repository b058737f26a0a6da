import random
import zlib

from barmart.llm.toxicity import held_out, score_toxicity, train, without_toxic
from tests.llm.rows import SCHEMA, frame
from pyspark.sql import functions as F


def sample_texts(n=1500):
    """Made-up texts: toxic where an invented insult meets an invented group name, or where a slur stands."""
    rng, rows, labels = random.Random(5), [], []
    plain = [f"w{i}" for i in range(200)]
    for i in range(n):
        words = rng.choices(plain, k=rng.randint(5, 60))
        kind = rng.random()
        words += ["zorgish"] * (kind < 0.3) + ["plonkers"] * (0.15 < kind < 0.45) + ["quibnard" + rng.choice("aeiou")] * (kind > 0.9)
        rng.shuffle(words)
        rows.append((i, " ".join(words)))
        labels.append((i, 1, int(0.15 < kind < 0.3 or kind > 0.9)))
    return rows, labels


def test_learns_pairs_and_stems_on_held_out_texts(spark):
    rows, labels = sample_texts()
    docs = frame(spark, rows + [(9000, None), (9001, ""), (9002, "w1 " * 20000)])
    model = train(docs, spark.createDataFrame(labels, "doc_id long, quality int, toxic int"))
    got = {r.doc_id: r for r in score_toxicity(docs, model).collect()}
    assert len(got) == len(rows) + 3 and all(0 <= r.score <= 1 and r.predicted == (r.score >= 0.5) for r in got.values())
    unseen = [(i, t) for i, _, t in labels if zlib.crc32(str(i).encode()) % 5 == 0]
    assert sum(got[i].predicted == t for i, t in unseen) / len(unseen) > 0.95
    assert got[9000].predicted == got[9001].predicted == got[9002].predicted == 0
    kept = without_toxic(docs, model)
    assert kept.columns == docs.columns and kept.count() == sum(not r.predicted for r in got.values())


def test_learns_a_pair_of_which_neither_word_tells_alone(spark):
    rng, rows, labels = random.Random(3), [], []
    for i in range(3000):
        # Made-up words: the insult and the group are toxic together only, and each has the average share of toxic texts.
        insult, group = rng.random() < 0.3, rng.random() < 0.3
        slur = not insult and not group and rng.random() < 0.43
        words = rng.choices([f"w{k}" for k in range(200)], k=rng.randint(5, 60)) + ["zorgish"] * insult + ["plonkers"] * group + ["quibnard"] * slur
        rng.shuffle(words)
        rows.append((i, " ".join(words)))
        labels.append((i, 1, int(insult and group or slur)))
    docs = frame(spark, rows)
    got = {r.doc_id: r.predicted for r in score_toxicity(docs, train(docs, spark.createDataFrame(labels, "doc_id long, quality int, toxic int"))).collect()}
    unseen = [(i, t) for i, _, t in labels if zlib.crc32(str(i).encode()) % 5 == 0]
    assert sum(got[i] == t for i, t in unseen) / len(unseen) > 0.97


def test_without_labels_or_documents(spark):
    docs = frame(spark, [(1, "a"), (2, "b")])
    none = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    assert [r.predicted for r in score_toxicity(docs, train(docs, none)).collect()] == [0, 0]
    one_kind = spark.createDataFrame([(1, 1, 0), (2, None, None)], none.schema)
    assert [r.predicted for r in score_toxicity(docs, train(docs, one_kind)).collect()] == [0, 0]
    assert score_toxicity(spark.createDataFrame([], SCHEMA), train(docs, none)).collect() == []


def test_held_out_ids(spark):
    got = spark.range(50).select("id", held_out(F.col("id")).alias("h")).collect()
    assert all(r.h == (zlib.crc32(str(r.id).encode()) % 5 == 0) for r in got)
