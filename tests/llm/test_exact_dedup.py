import hashlib
import re
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from barmart.llm.exact_dedup import exact_duplicates, md5_bytes, without_duplicates
from tests.llm.rows import SCHEMA, frame, texts


def expected(rows):
    body = {i: re.sub(r"[\x20\x09-\x0D]+", " ", t or "") for i, t in rows}
    groups = defaultdict(list)
    for i, t in body.items():
        groups[t].append(i)
    return {i: (min(groups[t]), len(groups[t]), i == min(groups[t]), hashlib.sha256(t.encode()).hexdigest()) for i, t in body.items()}


@pytest.mark.parametrize("content_hash", [md5_bytes, lambda body: F.unhex(F.substring(F.md5(body), 1, 2))])
def test_groups_equal_texts_even_when_hashes_collide(spark, content_hash):
    rows = texts() + [(5000, "x  y"), (5001, "x\ty"), (5002, "x y"), (5003, "x y ")]
    got = {r[0]: tuple(r[1:]) for r in exact_duplicates(frame(spark, rows), content_hash).collect()}
    assert got == expected(rows)


def test_filter_keeps_one_row_of_each_group_and_all_columns(spark):
    rows = texts()
    kept = without_duplicates(frame(spark, rows))
    assert kept.columns == ["doc_id", "text", "lang", "source", "n_chars"]
    assert {r.doc_id for r in kept.collect()} == {i for i, x in expected(rows).items() if x[2]}


def test_filter_keeps_one_row_of_each_text_when_ids_repeat_or_are_missing(spark):
    rows = [(None, "a"), (4, "a"), (None, "b"), (None, " c"), (None, "  c"), (7, "d"), (7, "d"), (7, "e"), (8, "e"), (9, "f"), (9, "g")]
    docs = frame(spark, rows)
    kept = without_duplicates(docs)
    assert kept.columns == docs.columns
    got = sorted((r.text.strip(), r.doc_id) for r in kept.collect())
    assert got == [("a", 4), ("b", None), ("c", None), ("d", 7), ("e", 7), ("f", 9), ("g", 9)]
    for content_hash in (md5_bytes, lambda body: F.unhex(F.lit("00"))):
        found = exact_duplicates(docs, content_hash).collect()
        assert len(found) == len(rows) and sum(r.kept for r in found) == 7


def test_empty_table_and_missing_ids(spark):
    assert exact_duplicates(spark.createDataFrame([], SCHEMA)).collect() == []
    got = exact_duplicates(spark.createDataFrame([(None, "a"), (4, "a"), (None, "b")], "doc_id long, text string")).collect()
    assert sorted((r.doc_id or 0, r.keep_id or 0, r.group_size, r.kept) for r in got) == [(0, 0, 1, True), (0, 4, 2, False), (4, 4, 2, True)]
