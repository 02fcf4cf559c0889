"""Checks of the vocabulary, concept and concept_relationship tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from termsync.config import ID_FLOOR
from termsync.operators.relationships import flag_ends
from termsync.operators.skew import salted_lookup_join
from termsync.schemas import CONCEPT_COLUMNS, VOCABULARY_COLUMNS

INT32_MAX = 2_147_483_647
MAPPING_LABELS = ("Maps to", "Maps from", "Mapped from")


def duplicate_vocabulary_ids(vocabulary: DataFrame) -> DataFrame:
    """Vocabulary ids held by two or more registry rows."""
    return (
        vocabulary.groupBy("vocabulary_id")
        .agg(
            F.count(F.lit(1)).alias("n_rows"),
            F.count_distinct(F.struct(*VOCABULARY_COLUMNS)).alias("n_distinct_rows"),
            F.array_sort(F.collect_set("vocabulary_name")).alias("names"),
        )
        .where(F.col("n_rows") >= 2)
    )


def duplicate_concept_ids(concept: DataFrame) -> DataFrame:
    """Concept ids held by two or more concept rows."""
    return (
        concept.where(F.col("concept_id").isNotNull())
        .groupBy("concept_id")
        .agg(
            F.count(F.lit(1)).alias("n_rows"),
            F.count_distinct(F.struct(*CONCEPT_COLUMNS)).alias("n_distinct_rows"),
        )
        .where(F.col("n_rows") >= 2)
    )


def missing_reverse_edges(concept_relationship: DataFrame) -> DataFrame:
    """Distinct mapping edges without their reverse edge."""
    edges = concept_relationship.where(F.col("relationship_id").isin(*MAPPING_LABELS)).select(
        "concept_id_1", "concept_id_2", "relationship_id"
    ).distinct()
    direction = F.when(F.col("relationship_id") == F.lit("Maps to"), F.lit("to")).otherwise(F.lit("from"))
    need = F.when(F.col("relationship_id") == F.lit("Maps to"), F.lit("from")).otherwise(F.lit("to"))
    have = edges.select(
        F.col("concept_id_1").alias("_a"), F.col("concept_id_2").alias("_b"), direction.alias("_dir")
    ).distinct()
    return edges.withColumn("_need", need).join(
        have,
        (F.col("concept_id_1") == F.col("_b")) & (F.col("concept_id_2") == F.col("_a")) & (F.col("_need") == F.col("_dir")),
        "left_anti",
    ).select("concept_id_1", "concept_id_2", "relationship_id")


def repeated_relationships(concept_relationship: DataFrame) -> DataFrame:
    """Edges stored more than once."""
    return (
        concept_relationship.groupBy("concept_id_1", "concept_id_2", "relationship_id")
        .agg(F.count(F.lit(1)).alias("n_rows"))
        .where(F.col("n_rows") >= 2)
    )


def orphan_relationships(concept_relationship: DataFrame, concept: DataFrame) -> DataFrame:
    """Edges with an end that is NULL or not a concept id (two-valued)."""
    ids = concept.select("concept_id").where(F.col("concept_id").isNotNull()).distinct().withColumn("_known", F.lit(True))
    edges = concept_relationship.select("concept_id_1", "concept_id_2", "relationship_id")
    joined = flag_ends(edges, ids, ["_known"])
    missing_1 = F.col("concept_id_1").isNull() | F.col("_known_1").isNull()
    missing_2 = F.col("concept_id_2").isNull() | F.col("_known_2").isNull()
    return joined.where(missing_1 | missing_2).select(
        "concept_id_1", "concept_id_2", "relationship_id", missing_1.alias("missing_1"), missing_2.alias("missing_2")
    )


def custom_id_range_usage(concept: DataFrame, floor: int = ID_FLOOR) -> DataFrame:
    """Use of the custom id range: count, bounds, unused ids inside, next id."""
    custom = concept.select("concept_id").where(F.col("concept_id") >= F.lit(floor)).distinct()
    stats = custom.agg(
        F.count(F.lit(1)).alias("n_ids"), F.min("concept_id").alias("min_id"), F.max("concept_id").alias("max_id")
    )
    next_id = concept.agg(
        F.greatest(F.lit(floor).cast("bigint"), F.max("concept_id") + F.lit(1)).cast("bigint").alias("n")
    ).scalar()
    unused = F.when(F.col("n_ids") > 0, F.col("max_id") - F.col("min_id") + F.lit(1) - F.col("n_ids")).otherwise(F.lit(0))
    return stats.select(
        "n_ids",
        "min_id",
        "max_id",
        unused.cast("bigint").alias("unused_inside"),
        next_id.alias("next_id"),
        (F.lit(INT32_MAX) - next_id + F.lit(1)).cast("bigint").alias("remaining_32bit"),
    )


def custom_concept_mapping_view(concept: DataFrame, concept_relationship: DataFrame, prefix: str = "CH_") -> DataFrame:
    """Prefixed custom concepts with their distinct Maps to targets and target
    attributes; a concept without such edges gives one row with NULL targets."""
    custom = concept.where(F.col("vocabulary_id").startswith(prefix)).select(
        "concept_id", "vocabulary_id", "concept_code", "concept_name"
    )
    edges = concept_relationship.where(F.col("relationship_id") == F.lit("Maps to")).select(
        F.col("concept_id_1").alias("_src"), F.col("concept_id_2").alias("target_concept_id")
    ).distinct()
    targets = concept.select(
        F.col("concept_id").alias("_tid"),
        F.col("concept_name").alias("target_name"),
        F.col("domain_id").alias("target_domain_id"),
        F.col("vocabulary_id").alias("target_vocabulary_id"),
        F.col("standard_concept").alias("target_standard_concept"),
    )
    with_edges = custom.join(edges, F.col("concept_id") == F.col("_src"), "left")
    # many custom concepts map to a few frequent targets: salt the target lookup
    targets = targets.withColumnRenamed("_tid", "target_concept_id")
    return salted_lookup_join(with_edges, targets, ["target_concept_id"], "left").select(
        "concept_id",
        "vocabulary_id",
        "concept_code",
        "concept_name",
        "target_concept_id",
        "target_name",
        "target_domain_id",
        "target_vocabulary_id",
        "target_standard_concept",
    )


def ndc_concept_code_check(concept: DataFrame, vocabulary_id: str = "NDC") -> DataFrame:
    """Drug-code concepts whose code is malformed or shared."""
    ndc = concept.where(F.col("vocabulary_id") == F.lit(vocabulary_id)).select("concept_id", "concept_code")
    per_code = ndc.where(F.col("concept_code").isNotNull()).groupBy("concept_code").agg(
        F.count(F.lit(1)).alias("_same")
    )
    checked = ndc.join(per_code, "concept_code", "left").select(
        "concept_id",
        "concept_code",
        (F.col("concept_code").isNull() | ~F.col("concept_code").rlike(r"\A[0-9]{11}\z")).alias("bad_format"),
        F.coalesce(F.col("_same"), F.lit(0)).cast("bigint").alias("n_same_code"),
    )
    return checked.where(F.col("bad_format") | (F.col("n_same_code") >= 2))


def concept_domain_profile(concept: DataFrame, floor: int = ID_FLOOR) -> DataFrame:
    """Concept counts per vocabulary, domain and standard flag."""
    return concept.groupBy("vocabulary_id", "domain_id", "standard_concept").agg(
        F.count(F.lit(1)).alias("n_concepts"),
        F.count("invalid_reason").alias("n_invalid"),
        F.sum((F.col("concept_id") >= F.lit(floor)).cast("long")).cast("bigint").alias("n_custom"),
    ).select(
        "vocabulary_id", "domain_id", "standard_concept", "n_concepts", "n_invalid",
        F.coalesce(F.col("n_custom"), F.lit(0)).cast("bigint").alias("n_custom"),
    )
