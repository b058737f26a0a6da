import hashlib
import re

import pytest

from barmart.llm.passage_dedup import passage_digests, remove_repeated_passages
from tests.llm.rows import SCHEMA, frame, texts

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def expected(rows, n):
    words = {i: WORD.findall(t or "") for i, t in rows}
    first = {}
    for i in sorted(words):
        for k in range(len(words[i]) - n + 1):
            first.setdefault(tuple(words[i][k : k + n]), i)
    out = {}
    for i, w in words.items():
        gone = {j for k in range(len(w) - n + 1) if first[tuple(w[k : k + n])] < i for j in range(k, k + n)}
        out[i] = (len(w), len(gone), " ".join(x for j, x in enumerate(w) if j not in gone))
    return out


@pytest.mark.parametrize("n", [3, 13])
def test_same_as_comparing_all_windows(spark, n):
    rows = texts()
    want = expected(rows, n)
    got = {r.doc_id: (r.n_words, r.n_removed, r.text) for r in remove_repeated_passages(frame(spark, rows), n, cells=1 << 16).collect()}
    assert got == want
    assert sum(x[1] for x in want.values()) > 100


def test_very_common_passages_and_digests(spark):
    rows = [(i, "a b c d e f g h i j k l m n " + f"own{i} " * (i % 3)) for i in range(300)]
    want = expected(rows, 13)
    got = {r.doc_id: (r.n_words, r.n_removed, r.kept_sha256) for r in passage_digests(frame(spark, rows), cells=1 << 16).collect()}
    assert got == {i: (a, b, hashlib.sha256(t.encode()).hexdigest()) for i, (a, b, t) in want.items()}


def test_empty_table(spark):
    assert passage_digests(spark.createDataFrame([], SCHEMA), cells=1 << 16).collect() == []
