"""Contributed mappings: validation, acceptance, conflicts and merge into the map.

A contribution needs a source value (not blank) and a standard target concept
(``standard_concept = 'S'``).  Checks apply in order, and the first failing check
names the status.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from termsync.config import VALID_END
from termsync.functions.text import is_blank, strip_ws
from termsync.functions.time import utc_date
from termsync.operators.skew import salted_lookup_join
from termsync.schemas import MAP_COLUMNS

VALID = "valid"
MISSING_SOURCE = "missing_source"
MISSING_TARGET = "missing_target"
NOT_STANDARD = "not_standard"
STATUSES = [VALID, MISSING_SOURCE, MISSING_TARGET, NOT_STANDARD]


def standard_concept_ids(concept: DataFrame) -> DataFrame:
    """Distinct ids of standard concepts, as ``_std_id``."""
    return (
        concept.where(F.col("standard_concept") == F.lit("S"))
        .select(F.col("concept_id").alias("_std_id"))
        .where(F.col("_std_id").isNotNull())
        .distinct()
    )


def with_status(submissions: DataFrame, concept: DataFrame) -> DataFrame:
    """Add ``status`` to every submission."""
    standard = standard_concept_ids(concept).select(F.col("_std_id").alias("target_concept_id"), F.lit(True).alias("_std"))
    # the ids of all standard concepts would pass through the driver for every batch of submissions
    joined = salted_lookup_join(submissions, standard, ["target_concept_id"], "left", lookup_hint="merge")
    status = (
        F.when(is_blank(F.col("source_value")), F.lit(MISSING_SOURCE))
        .when(F.col("target_concept_id").isNull(), F.lit(MISSING_TARGET))
        .when(F.col("_std").isNull(), F.lit(NOT_STANDARD))
        .otherwise(F.lit(VALID))
    )
    return joined.withColumn("status", status).drop("_std")


def validate_mappings(submissions: DataFrame, concept: DataFrame) -> DataFrame:
    """Status of each contributed mapping: valid, missing_source, missing_target or not_standard."""
    return with_status(submissions, concept).select("submission_id", "source_value", "target_concept_id", "status")


def valid_submissions(submissions: DataFrame, concept: DataFrame) -> DataFrame:
    """Valid submissions with ``code`` = trimmed source value."""
    return (
        with_status(submissions, concept)
        .where(F.col("status") == F.lit(VALID))
        .withColumn("code", strip_ws(F.col("source_value")))
    )


def accept_mapping_submissions(submissions: DataFrame, concept: DataFrame) -> DataFrame:
    """Latest valid submission per (trimmed source value, vocabulary); ties go to the
    greatest submission id."""
    latest_first = Window.partitionBy("code", "source_vocabulary_id").orderBy(
        F.col("submitted_at").desc(), F.col("submission_id").desc()
    )
    return (
        valid_submissions(submissions, concept)
        .withColumn("_pick", F.row_number().over(latest_first))
        .where(F.col("_pick") == 1)
        .select(
            F.col("code").alias("source_value"),
            "source_vocabulary_id",
            "source_description",
            "target_concept_id",
            "contributor",
            "submission_id",
            "submitted_at",
        )
    )


def quarantined_submissions(submissions: DataFrame, concept: DataFrame) -> DataFrame:
    """Invalid submissions, all columns, with their status."""
    return with_status(submissions, concept).where(F.col("status") != F.lit(VALID))


def conflicting_submissions(submissions: DataFrame, concept: DataFrame) -> DataFrame:
    """Codes for which valid contributions propose two or more targets."""
    valid = valid_submissions(submissions, concept)
    return (
        valid.groupBy("code", "source_vocabulary_id")
        .agg(
            F.count_distinct("target_concept_id").alias("n_targets"),
            F.array_sort(F.collect_set("target_concept_id")).alias("targets"),
            F.count_distinct("contributor").alias("n_contributors"),
        )
        .where(F.col("n_targets") >= 2)
        .select(F.col("code").alias("source_value"), "source_vocabulary_id", "n_targets", "targets", "n_contributors")
    )


def submission_vs_map_diff(accepted: DataFrame, source_map: DataFrame) -> DataFrame:
    """Each accepted contribution against the map: new code, same or different target."""
    per_code = source_map.select(
        F.col("source_code").alias("_code"), F.col("source_vocabulary_id").alias("_vocab"), F.col("target_concept_id").alias("_t")
    ).distinct().groupBy("_code", "_vocab").agg(
        F.array_sort(F.collect_list("_t")).alias("map_targets"), F.lit(True).alias("_known")
    )
    joined = accepted.join(
        per_code,
        (F.col("source_value") == F.col("_code")) & (F.col("source_vocabulary_id") == F.col("_vocab")),
        "left",
    )
    change = (
        F.when(F.col("_known").isNull(), F.lit("new_code"))
        .when(F.array_contains(F.col("map_targets"), F.col("target_concept_id")), F.lit("same_target"))
        .otherwise(F.lit("different_target"))
    )
    return joined.select(
        "source_value",
        "source_vocabulary_id",
        "target_concept_id",
        change.alias("change"),
        F.coalesce(F.col("map_targets"), F.array().cast("array<bigint>")).alias("map_targets"),
    )


def submission_contributor_stats(submissions: DataFrame, concept: DataFrame) -> DataFrame:
    """Submissions per contributor by status, with the time of the latest one."""
    s = with_status(submissions, concept)

    def n(status: str):
        return F.count(F.when(F.col("status") == F.lit(status), F.lit(1))).alias(f"n_{status}")

    return s.groupBy("contributor").agg(
        F.count(F.lit(1)).alias("n_submissions"),
        n(VALID),
        n(MISSING_SOURCE),
        n(MISSING_TARGET),
        n(NOT_STANDARD),
        F.max("submitted_at").alias("last_submitted_at"),
    )


def upsert_into_map(source_map: DataFrame, accepted: DataFrame, concept: DataFrame) -> DataFrame:
    """Replace every map row of each accepted (code, vocabulary) with the accepted row."""
    keys = accepted.select(F.col("source_value").alias("_code"), F.col("source_vocabulary_id").alias("_vocab"))
    kept = source_map.join(
        keys,
        (F.col("source_code") == F.col("_code")) & (F.col("source_vocabulary_id") == F.col("_vocab")),
        "left_anti",
    )
    target_vocab = concept.select(
        F.col("concept_id").alias("target_concept_id"), F.col("vocabulary_id").alias("target_vocabulary_id")
    )
    added = salted_lookup_join(accepted, target_vocab, ["target_concept_id"], "left").select(
        F.col("source_value").alias("source_code"),
        F.lit(0).cast("bigint").alias("source_concept_id"),
        "source_vocabulary_id",
        F.col("source_description").alias("source_code_description"),
        "target_concept_id",
        "target_vocabulary_id",
        utc_date(F.col("submitted_at")).alias("valid_start_date"),
        F.lit(VALID_END).cast("date").alias("valid_end_date"),
        F.lit(None).cast("string").alias("invalid_reason"),
    )
    return kept.select(*MAP_COLUMNS).unionByName(added)
