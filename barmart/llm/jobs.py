"""Runnable text jobs, each taking ``(spark, tables_dir)``.

The folder holds ``documents``, ``labels``, ``benchmark`` and ``embeddings`` as Parquet.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barmart.llm import (
    decontamination,
    exact_dedup,
    language_id,
    license_scan,
    ngram_join,
    packing,
    passage_dedup,
    secret_scan,
    spelling_variants,
    suffix_dedup,
    toxicity,
    whitening,
)


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def repeated_strings_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of each document without the 100-byte strings that stand earlier in the corpus."""
    return suffix_dedup.remove_repeated_strings(_table(spark, tables_dir, "documents"), digest=True)


def toxicity_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A toxicity score for every document, and whether its id was kept from training."""
    docs = _table(spark, tables_dir, "documents")
    scores = toxicity.score_toxicity(docs, toxicity.train(docs, _table(spark, tables_dir, "labels")))
    return scores.select("doc_id", toxicity.held_out(F.col("doc_id")).alias("held_out"), "score", "predicted")


def passage_dedup_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of each document without the 13-word passages that earlier documents hold."""
    return passage_dedup.passage_digests(_table(spark, tables_dir, "documents"))


def near_duplicates_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The group of near duplicates of every document, by its five-word shingles."""
    return ngram_join.near_duplicates(_table(spark, tables_dir, "documents"))


def secrets_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Credentials in every document: pattern matches and tokens that fit a learned format."""
    return secret_scan.secret_summary(_table(spark, tables_dir, "documents"))


def packing_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The place of every document piece in training sequences of 2048 tokens."""
    return packing.pack_documents(_table(spark, tables_dir, "documents"), packing.tokenizer_definition())


def exact_duplicates_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The group of equal texts of every document."""
    return exact_dedup.exact_duplicates(_table(spark, tables_dir, "documents"))


def benchmark_hits_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words of every document that belong to ten-word passages of the benchmark, and the items they come from."""
    found = decontamination.benchmark_hits(_table(spark, tables_dir, "documents"), _table(spark, tables_dir, "benchmark"))
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def licenses_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licence phrases and notices of every document."""
    return license_scan.license_summary(_table(spark, tables_dir, "documents"))


def spelling_variants_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The more frequent spelling of every word of the corpus, one run in 199 having lost a letter."""
    return spelling_variants.spelling_variants(spelling_variants.vocabulary(_table(spark, tables_dir, "documents")))


def languages_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document, and whether its id was kept from training."""
    docs = _table(spark, tables_dir, "documents")
    found = language_id.identify(docs, language_id.train(docs))
    return found.select("doc_id", language_id.held_out(F.col("doc_id")).alias("held_out"), "lang_pred", "score")


def whitening_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every embedding on the eight strongest principal components, each with variance 1."""
    return whitening.whiten(_table(spark, tables_dir, "embeddings"))
