import random
import re

import pytest

from barmart.llm.decontamination import benchmark_hits, without_contaminated
from tests.llm.rows import SCHEMA, frame, texts

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words(text):
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def expected(rows, bench, n):
    out = {}
    for i, t in rows:
        w, hit, items = words(t), set(), set()
        for item, b in bench:
            p = words(b)
            k = min(n, len(p))
            for window in {tuple(p[j : j + k]) for j in range(len(p) - k + 1)} if k else ():
                for s in range(len(w) - k + 1):
                    if tuple(w[s : s + k]) == window:
                        hit |= set(range(s, s + k))
                        items |= {str(item)} - {"None"}
        out[i] = (len(w), len(hit), sorted(items))
    return out


@pytest.mark.parametrize("block_chars", [10**7, 700])
def test_same_as_comparing_everything(spark, block_chars):
    rng = random.Random(3)
    rows = texts()
    full = [t for _, t in rows if t and len(t) > 200]
    bench = [(i, " ".join(t.split(" ")[5 : 5 + rng.randint(3, 25)]).upper() + "!") for i, t in enumerate(full[:12])]
    bench += [(50, "SAME, same"), (51, None), (52, ""), (53, "..."), (None, full[13]), (7, full[14]), (7, full[14]), (54, "never seen words here")]
    rows.append((7000, full[3] * 40))
    got = benchmark_hits(frame(spark, rows), spark.createDataFrame(bench, "item_id long, text string"), 10, block_chars)
    assert {r.doc_id: (r.n_words, r.n_hit, r.items) for r in got.collect()} == expected(rows, bench, 10)


def test_rows_with_repeated_or_missing_ids_are_judged_one_by_one(spark):
    """The passages are made up; the small blocks must give what one block gives."""
    bench = spark.createDataFrame([(i, f"k{i} l{i} m{i} n{i} o{i}") for i in range(30)], "item_id long, text string")
    rows = [(1, "a k3 l3 m3 n3 o3"), (1, "clean"), (1, "clean"), (None, "k4 l4 m4 n4 o4 k5 l5 m5 n5 o5"), (None, "clean too"), (2, None)]
    for size in (10**7, 120):
        got = benchmark_hits(frame(spark, rows), bench, block_chars=size).collect()
        assert sorted((r.doc_id or 0, r.n_words, r.n_hit, r["items"]) for r in got) == [
            (0, 2, 0, []), (0, 10, 10, ["4", "5"]), (1, 1, 0, []), (1, 1, 0, []), (1, 6, 5, ["3"]), (2, 0, 0, [])]
        kept = without_contaminated(frame(spark, rows), bench, block_chars=size)
        assert sorted((r.doc_id or 0, r.text or "") for r in kept.collect()) == [(0, "clean too"), (1, "clean"), (1, "clean"), (2, "")]


def test_filter_and_empty_tables(spark):
    bench = spark.createDataFrame([(1, "k l m n")], "item_id long, text string")
    docs = frame(spark, [(1, "a K, l m n"), (2, "k l m"), (3, None)])
    assert sorted(r.doc_id for r in without_contaminated(docs, bench).collect()) == [2, 3]
    assert without_contaminated(docs, bench.limit(0)).count() == 3
    assert benchmark_hits(spark.createDataFrame([], SCHEMA), bench).collect() == []
