"""Checks of the source-to-concept map: coverage, targets, keys and fan-in.

A map row's target *resolves* when it is non-null, not 0 ("No matching concept") and
an existing concept id.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from termsync.config import SyncConfig
from termsync.functions.predicates import matches_prefix
from termsync.functions.text import fold_text
from termsync.operators.drug_reports import ranked_top
from termsync.operators.skew import salted_lookup_join


def _concept_ids(concept: DataFrame, alias: str = "_id") -> DataFrame:
    return concept.select(F.col("concept_id").alias(alias)).where(F.col(alias).isNotNull()).distinct()


def _known_targets(concept: DataFrame) -> DataFrame:
    """Distinct concept ids as ``target_concept_id`` with a ``_known`` flag."""
    return _concept_ids(concept, "target_concept_id").withColumn("_known", F.lit(True))


def with_resolved_flag(source_map: DataFrame, concept: DataFrame) -> DataFrame:
    """Add boolean ``resolved`` to each map row.

    Targets are skewed (a few concepts, 0 among them, take a large share of the map),
    so the lookup is salted on hot targets.
    """
    flagged = salted_lookup_join(source_map, _known_targets(concept), ["target_concept_id"], "left")
    resolved = (F.col("target_concept_id") != F.lit(0)) & F.col("_known").isNotNull()
    return flagged.withColumn("resolved", F.coalesce(resolved, F.lit(False))).drop("_known")


def current_map_rows(source_map: DataFrame, as_of) -> DataFrame:
    """Map rows in force on ``as_of``: not invalidated and inside their interval."""
    day = F.lit(as_of).cast("date")
    return source_map.where(
        F.col("invalid_reason").isNull()
        & (F.col("valid_start_date") <= day)
        & (day <= F.col("valid_end_date"))
    )


def map_coverage_by_vocabulary(source_map: DataFrame, concept: DataFrame) -> DataFrame:
    """Rows, codes and share of resolved rows per source vocabulary of the map."""
    flagged = with_resolved_flag(source_map.select("source_vocabulary_id", "source_code", "target_concept_id"), concept)
    return flagged.groupBy("source_vocabulary_id").agg(
        F.count(F.lit(1)).alias("map_rows"),
        F.count_distinct("source_code").alias("distinct_codes"),
        F.sum(F.col("resolved").cast("long")).alias("resolved_rows"),
    ).select(
        "source_vocabulary_id",
        "map_rows",
        "distinct_codes",
        F.col("resolved_rows").cast("bigint"),
        (F.col("resolved_rows") / F.col("map_rows")).cast("double").alias("share_resolved"),
    )


def unmapped_source_codes(source_map: DataFrame, concept: DataFrame) -> DataFrame:
    """Codes none of whose map rows resolve."""
    flagged = with_resolved_flag(source_map.select("source_vocabulary_id", "source_code", "target_concept_id"), concept)
    return (
        flagged.groupBy("source_vocabulary_id", "source_code")
        .agg(F.count(F.lit(1)).alias("n_rows"), F.max(F.col("resolved")).alias("_any"))
        .where(~F.col("_any"))
        .select("source_vocabulary_id", "source_code", "n_rows")
    )


def dangling_map_targets(source_map: DataFrame, concept: DataFrame) -> DataFrame:
    """Map rows whose non-null target is not a concept id."""
    rows = source_map.select("source_vocabulary_id", "source_code", "target_concept_id").where(
        F.col("target_concept_id").isNotNull()
    )
    return (
        salted_lookup_join(rows, _known_targets(concept), ["target_concept_id"], "left")
        .where(F.col("_known").isNull())
        .groupBy("source_vocabulary_id", "source_code", "target_concept_id")
        .agg(F.count(F.lit(1)).alias("n_rows"))
    )


def nonstandard_map_targets(source_map: DataFrame, concept: DataFrame) -> DataFrame:
    """Map rows whose existing target is not standard or not valid."""
    targets = concept.select(
        F.col("concept_id").alias("target_concept_id"),
        F.col("standard_concept"),
        F.col("invalid_reason").alias("_target_invalid"),
    ).where(
        ~F.coalesce(F.col("standard_concept") == F.lit("S"), F.lit(False))
        | F.col("_target_invalid").isNotNull()
    )
    per_code = (
        source_map.where(F.col("target_concept_id").isNotNull() & (F.col("target_concept_id") != F.lit(0)))
        .groupBy("source_vocabulary_id", "source_code", "target_concept_id")
        .agg(F.count(F.lit(1)).alias("n_rows"))
    )
    return salted_lookup_join(per_code, targets, ["target_concept_id"], "inner").select(
        "source_vocabulary_id",
        "source_code",
        "target_concept_id",
        "standard_concept",
        F.col("_target_invalid").alias("invalid_reason"),
        "n_rows",
    )


def repeated_natural_keys(source_map: DataFrame) -> DataFrame:
    """Natural keys held by more than one map row, each of which becomes its own concept."""
    return (
        source_map.groupBy("source_code_description", "source_vocabulary_id", "source_code")
        .agg(F.count(F.lit(1)).alias("n_rows"), F.count_distinct("target_concept_id").alias("n_targets"))
        .where(F.col("n_rows") > 1)
    )


def one_to_many_source_codes(source_map: DataFrame) -> DataFrame:
    """Codes with two or more distinct non-null targets, with the sorted target list.

    Distinct (code, target) pairs are formed first, so the collected list of a code is
    exactly its output value and never holds repeats.
    """
    pairs = source_map.select("source_vocabulary_id", "source_code", "target_concept_id").where(
        F.col("target_concept_id").isNotNull()
    ).distinct()
    return (
        pairs.groupBy("source_vocabulary_id", "source_code")
        .agg(F.count(F.lit(1)).alias("n_targets"), F.array_sort(F.collect_list("target_concept_id")).alias("targets"))
        .where(F.col("n_targets") >= 2)
    )


def wildcard_prefix_victims(concept: DataFrame, concept_relationship: DataFrame, cfg: SyncConfig = SyncConfig()) -> DataFrame:
    """Concepts the unescaped ``LIKE`` prefix treats as owned although their vocabulary
    does not start with the literal prefix, with the number of their edges."""
    victims = concept.where(
        matches_prefix(F.col("vocabulary_id"), cfg.prefix, literal=False)
        & ~F.col("vocabulary_id").startswith(cfg.prefix)
    ).select("concept_id", "vocabulary_id", "concept_code")
    ends = concept_relationship.select(
        F.explode(F.array_distinct(F.array("concept_id_1", "concept_id_2"))).alias("_end")
    ).where(F.col("_end").isNotNull())
    per_end = ends.groupBy("_end").agg(F.count(F.lit(1)).alias("_n"))
    return victims.join(per_end, F.col("concept_id") == F.col("_end"), "left").select(
        "concept_id", "vocabulary_id", "concept_code", F.coalesce(F.col("_n"), F.lit(0)).cast("bigint").alias("n_edges")
    )


def null_key_churn(source_map: DataFrame, concept: DataFrame) -> DataFrame:
    """Map codes whose natural key has a NULL and whose target exists."""
    rows = source_map.where(
        F.col("source_code_description").isNull()
        | F.col("source_vocabulary_id").isNull()
        | F.col("source_code").isNull()
    ).select("source_vocabulary_id", "source_code", "target_concept_id")
    return (
        salted_lookup_join(rows, _known_targets(concept), ["target_concept_id"], "inner")
        .groupBy("source_vocabulary_id", "source_code")
        .agg(F.count(F.lit(1)).alias("n_rows"))
    )


def description_drift(concept: DataFrame, source_map: DataFrame) -> DataFrame:
    """Concepts whose name differs from a matching map description only in case or
    white space."""
    m = source_map.select("source_vocabulary_id", "source_code", "source_code_description").distinct()
    pairs = concept.select("concept_id", "vocabulary_id", "concept_code", "concept_name").join(
        m,
        (F.col("vocabulary_id") == F.col("source_vocabulary_id")) & (F.col("concept_code") == F.col("source_code")),
    )
    drift = (F.col("concept_name") != F.col("source_code_description")) & (
        fold_text(F.col("concept_name")) == fold_text(F.col("source_code_description"))
    )
    return pairs.where(drift).select(
        "concept_id", "vocabulary_id", "concept_code", "concept_name", "source_code_description"
    ).distinct()


def target_fan_in(source_map: DataFrame, top: int = 100) -> DataFrame:
    """The ``top`` targets by number of distinct local codes mapped to them."""
    per_code = (
        source_map.where(F.col("target_concept_id").isNotNull())
        .groupBy("target_concept_id", "source_vocabulary_id", "source_code")
        .agg(F.count(F.lit(1)).alias("_n"))
    )
    per_target = per_code.groupBy("target_concept_id").agg(
        F.count(F.lit(1)).alias("n_codes"), F.sum("_n").cast("bigint").alias("n_rows")
    )
    order = [F.col("n_codes").desc(), F.col("n_rows").desc(), F.col("target_concept_id").asc()]
    return ranked_top(per_target, order, top).select("rank", "target_concept_id", "n_codes", "n_rows")
