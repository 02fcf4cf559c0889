"""Prepare a crawl for training: keep documents in a known language, one of each group of
near-duplicates, without benchmark passages and secrets, and tokenize them.

``run(spark, tables_dir)`` applies the stages to the ``documents`` table.  Each stage is
written as Parquet to the session's shared folder before the next one reads it, so a lost
executor costs part of one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from termsync.llm import bpe, decontamination, language_id, near_duplicates, secrets
from termsync.llm.queries import read, tokenizer_file
from termsync.sources.workspace import materialize


def known_languages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents whose language is not recognised with enough confidence."""
    found = language_id.identify_languages(docs, F.lit(True))
    return found.where(~F.col("rejected")).select("doc.*")


def distinct_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    return near_duplicates.near_duplicate_groups(docs).where("keeper").select("doc.*")


def without_benchmarks(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that hold a passage of a benchmark item."""
    found = decontamination.find_benchmark_passages(docs, read(spark, tables_dir, "benchmark"))
    return found.where(F.size("spans") == 0).select("doc.*")


def without_secrets(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Replace every secret in the texts by a mark."""
    found = secrets.find_secrets(docs)
    columns = [F.col(f"doc.`{name}`").alias(name) for name in docs.columns]
    at = docs.columns.index("text")
    columns[at] = secrets.without_secrets(F.col("doc.text"), F.col("spans")).alias("text")
    if "n_chars" in docs.columns:
        length = F.coalesce(F.length(columns[at]).cast("long"), F.col("doc.n_chars"))
        columns[docs.columns.index("n_chars")] = F.when(F.size("spans") > 0, length).otherwise(F.col("doc.n_chars")).alias("n_chars")
    return found.select(*columns)


def tokenized(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Token ids of each document, as little-endian unsigned 32-bit integers."""
    coded = bpe.encode_and_decode(docs, tokenizer_file())
    return coded.select("doc.doc_id", "doc.lang", "doc.source", "n_tokens", "ids")


STAGES = [
    ("known_languages", known_languages),
    ("distinct_documents", distinct_documents),
    ("without_benchmarks", without_benchmarks),
    ("without_secrets", without_secrets),
    ("tokenized", tokenized),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``tables_dir``."""
    docs = read(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, tables_dir), name)
    return docs
