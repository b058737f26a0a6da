"""Exact duplicates: equal texts up to runs of white space.

Rows are grouped by a 128-bit hash of the normalised text.  The row with the
smallest id of each group stays, and the texts of each group are compared byte
by byte.  Should two different texts ever share a hash, their group is divided
by the texts themselves.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barmart.llm.stash import stash


def normalized(text: Column) -> Column:
    """The text with each run of white space as one space; a null text is empty."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), "[\\x20\\x09-\\x0D]+", " ")


def md5_bytes(body: Column) -> Column:
    return F.unhex(F.md5(body))


def _grouped(rows: DataFrame, *by: str) -> DataFrame:
    """Each row with its group's size and kept id; of rows that repeat that id, the first one is kept."""
    first = F.min(F.struct(F.col("doc_id").isNull().alias("missing"), "doc_id", "row")).alias("first")
    found = rows.join(rows.groupBy(*by).agg(first, F.count("*").alias("group_size")), list(by))
    return found.select("hash", "doc_id", F.col("first.doc_id").alias("keep_id"), "group_size", (F.col("row") == F.col("first.row")).alias("kept"), "text_sha256")


def exact_duplicates(docs: DataFrame, content_hash: Callable[[Column], Column] = md5_bytes) -> DataFrame:
    """Each row's group of equal texts.

    Returns one row per input row: ``doc_id``, ``keep_id`` (smallest id of the
    group), ``group_size``, ``kept`` and ``text_sha256``.  Null and empty texts
    are equal.  Exactly one row of each group is kept, also where rows repeat an
    id.  A row without an id is never the one that stays, unless no row of its
    group has one.
    """
    bodies = docs.select("doc_id", normalized(F.col("text")).alias("body")).withColumn("hash", content_hash(F.col("body")))
    digest, row = F.sha2("body", 256).alias("text_sha256"), F.monotonically_increasing_id().alias("row")
    found = _grouped(stash(bodies.select("doc_id", "hash", digest, row), "digests"), "hash")

    # Equal texts have the same smallest and largest text, which each task finds for its own rows first.
    pairs = found.where("group_size > 1").select(F.col("doc_id").alias("id"), F.col("hash").alias("of")).distinct()
    texts = bodies.join(pairs, F.col("doc_id").eqNullSafe(F.col("id")) & (F.col("hash") == F.col("of")), "left_semi")
    mixed = stash(texts.groupBy("hash").agg(F.min("body").alias("low"), F.max("body").alias("high")).where("low <> high").select("hash"), "collisions")
    if not mixed.isEmpty():
        split = stash(bodies.join(mixed, "hash", "left_semi").select("doc_id", "hash", "body", digest, row), "split")
        found = found.join(mixed, "hash", "left_anti").unionByName(_grouped(split, "hash", "body"))
    return found.drop("hash")


def without_duplicates(docs: DataFrame) -> DataFrame:
    """One row of each text, with all its columns."""
    texts = exact_duplicates(docs).groupBy("doc_id", "text_sha256").agg(F.max("kept").alias("kept"), F.count("*").alias("copies"))
    others = stash(texts.where("NOT kept OR copies > 1"), "copies")
    rows = docs.select(F.struct("*").alias("doc"), F.col("doc_id").alias("id"), F.sha2(normalized(F.col("text")), 256).alias("digest"))
    same = F.col("id").eqNullSafe(F.col("doc_id")) & (F.col("digest") == F.col("text_sha256"))
    rest = rows.join(others, same, "left_anti").select("doc.*")
    repeated = others.where("kept")
    if repeated.isEmpty():
        return rest
    # These rows share both id and text, and may differ in other columns.
    one = rows.join(repeated, same, "left_semi").groupBy("id", "digest").agg(F.min_by("doc", F.xxhash64(F.to_json("doc"))).alias("doc"))
    return rest.union(one.select("doc.*"))
