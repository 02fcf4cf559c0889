"""Jobs over the tables of a text corpus: each reads a folder of Parquet tables, applies one
operator to a whole table and returns a compact digest of its full result."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from termsync.llm import bpe, decontamination, exact_duplicates, language_id, merkle_manifest, near_duplicates, ranked_search
from termsync.llm import repeated_passages, secrets, token_records, toxicity, url_filter, vector_search

RULES = [
    url_filter.Rule("org", "/", allow=True),
    url_filter.Rule("example.org", "/es/", allow=False),
    url_filter.Rule("example.org", "/en/1", allow=False),
    url_filter.Rule("com", "/fr/", allow=True),
    url_filter.Rule("com", "/de/", allow=False),
]
END_ID = 1
TOXIC_FROM = 0.3


def read(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read(spark, tables_dir, "documents").select("doc_id", "text")


def tokenizer_file() -> str:
    """The word-level BPE tokenizer in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def fold(id_col: str, folds: int) -> Column:
    """Which of ``folds`` equal parts a row is in, by the CRC-32 of its id as text."""
    return F.pmod(F.crc32(F.coalesce(F.col(id_col).cast("string"), F.lit(""))), F.lit(folds))


def url_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether each page of the crawl may be used, and by which rule."""
    judged = url_filter.filter_urls(read(spark, tables_dir, "pages"), RULES)
    return judged.select("page.page_id", "host", "path", "rule", "verdict")


def benchmark_overlaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of each document also occurs in benchmark items, and in which."""
    found = decontamination.find_benchmark_passages(texts(spark, tables_dir), read(spark, tables_dir, "benchmark"))
    n_hit = F.aggregate("spans", F.lit(0).cast("long"), lambda n, s: n + s["end_word"] - s["first_word"])
    return found.select(
        "doc.doc_id",
        "n_words",
        n_hit.alias("n_hit"),
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        (F.size("spans") > 0).alias("contaminated"),
    )


def token_id_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tokenize the corpus to record files in id order, read them back, and sum them up."""
    folder = token_records.new_records_folder(spark)
    token_records.write_token_records(texts(spark, tables_dir), folder, tokenizer_file(), END_ID)
    records = token_records.read_token_records(spark, folder, tokenizer_file())
    return records.select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Probability that each document is toxic; a quarter of all ids teaches nothing."""
    scored = toxicity.score_toxicity(texts(spark, tables_dir), read(spark, tables_dir, "labels"), fold("doc_id", 4) == 2)
    return scored.select(
        "doc.doc_id", "held_out", "score", (F.col("score") >= TOXIC_FROM).cast("int").alias("predicted")
    )


def unrepeated_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of each document without the passages that an earlier one has too."""
    cut = repeated_passages.remove_repeated_passages(texts(spark, tables_dir))
    return cut.select("doc.doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))


def document_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Passwords, keys and other secrets in each document."""
    found = secrets.find_secrets(texts(spark, tables_dir))

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def count(kind: str) -> Column:
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return found.select(
        "doc.doc_id",
        *[count(kind) for kind in secrets.PATTERNS],
        F.sha2(listed(F.filter("spans", lambda s: s["kind"].isin(*secrets.PATTERNS))), 256).alias("base_sha256"),
        listed(F.col("spans")).alias("spans"),
    )


def near_duplicate_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The group of near-duplicates each document belongs to, by shingles of four words."""
    groups = near_duplicates.near_duplicate_groups(texts(spark, tables_dir), shingle_words=4)
    kept = F.coalesce(F.col("doc.doc_id") == F.col("component_id"), F.lit(True))
    return groups.select("doc.doc_id", "n_shingles", "component_id", kept.alias("kept"))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of each document; a fifth of all ids teaches nothing."""
    docs = read(spark, tables_dir, "documents").select("doc_id", "text", "lang")
    found = language_id.identify_languages(docs, fold("doc_id", 5) != 0)
    return found.select(
        "doc.doc_id", (fold("doc.doc_id", 5) == 0).alias("held_out"), F.col("language").alias("lang_pred"), "score", "rejected"
    )


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 vectors with the highest inner product for every twentieth vector id."""
    vectors = read(spark, tables_dir, "embeddings").select("vec_id", "embedding")
    found = vector_search.top_k_neighbours(vectors, F.col("vec_id") % 20 == 0)
    return found.select("query_id", "rank", F.col("id").alias("vec_id"), "score")


def bpe_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Encode and decode each document with the word-level BPE vocabulary."""
    coded = bpe.encode_and_decode(texts(spark, tables_dir), tokenizer_file(), digests=True)
    return coded.select(
        "doc.doc_id", "n_tokens", F.col("ids").alias("ids_sha256"), F.col("decoded").alias("decoded_sha256")
    )


def items_in_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 documents that match each benchmark item best."""
    return ranked_search.rank_documents(texts(spark, tables_dir), read(spark, tables_dir, "benchmark"))


def exact_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The document that stays of each group of equal texts."""
    found = exact_duplicates.exact_duplicates(texts(spark, tables_dir))
    return found.select("doc.doc_id", "keep_id", "group_size", "kept", "text_sha256")


def verified_manifest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Root hash of the corpus, and whether it still follows from each document after the
    letter case of every third one was changed."""
    docs = read(spark, tables_dir, "documents")
    columns = ["doc_id", "source", "lang", "n_chars", "text"]
    folded = F.when(F.col("text").isNotNull(), exact_duplicates.fold_ascii_case(F.col("text")))
    changed = F.when(fold("doc_id", 3) == 0, folded).otherwise(F.col("text"))
    rows = docs.select(
        "doc_id",
        "lang",
        merkle_manifest.leaf_hash(*map(F.col, columns)).alias("leaf"),
        merkle_manifest.leaf_hash(*map(F.col, columns[:-1]), changed).alias("changed_leaf"),
    )
    manifest = merkle_manifest.merkle_manifest(rows, F.col("leaf"), "lang", "doc_id")
    siblings = F.transform("proof", lambda step: F.concat(step["before"], step["after"]))
    folded_root = merkle_manifest.fold_proof(F.col("row.changed_leaf"), F.col("proof"))
    return manifest.select(
        "row.doc_id",
        "leaf",
        "subroot",
        "root",
        F.sha2(F.array_join(siblings, ""), 256).alias("proof_sha256"),
        folded_root.alias("folded_root"),
        (folded_root == F.col("root")).alias("verified"),
    )
