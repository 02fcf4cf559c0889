"""Move map rows from retired target concepts to the concepts that replace them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from termsync.operators.graph import transitive_closure
from termsync.operators.skew import salted_lookup_join
from termsync.sources.workspace import materialize


def target_replacements(targets: DataFrame, concept: DataFrame, concept_relationship: DataFrame) -> DataFrame:
    """For each outdated id in ``targets`` (column ``target_concept_id``) its replacements
    ``new_target`` with their vocabulary, or one row with NULLs if it has none.

    A target is outdated unless it is NULL, 0 or a valid standard concept.  Its replacements
    are the first valid standard concepts on the valid ``Maps to`` paths that leave it.
    """
    good = materialize(
        concept.where((F.col("concept_id") != 0) & (F.col("standard_concept") == "S") & F.col("invalid_reason").isNull())
        .select(F.col("concept_id").alias("new_target"), F.col("vocabulary_id").alias("new_vocabulary"))
        .distinct(),
        "valid_standard_concepts",
    )
    outdated = materialize(
        targets.where(F.col("target_concept_id") != 0)
        .select("target_concept_id")
        .distinct()
        .join(good.withColumnRenamed("new_target", "target_concept_id"), "target_concept_id", "left_anti"),
        "outdated_targets",
    )
    # a path ends at the first valid standard concept, so no link leaves one
    links = (
        concept_relationship.where((F.col("relationship_id") == "Maps to") & F.col("invalid_reason").isNull())
        .select(F.col("concept_id_1").alias("src"), F.col("concept_id_2").alias("dst"))
        .join(good.withColumnRenamed("new_target", "src"), "src", "left_anti")
    )
    reached = transitive_closure(links, starts=outdated.withColumnRenamed("target_concept_id", "src"))
    found = reached.select(F.col("src").alias("target_concept_id"), F.col("dst").alias("new_target")).join(good, "new_target")
    return outdated.join(found, "target_concept_id", "left").withColumn("outdated", F.lit(True))


def refreshed_map(source_map: DataFrame, concept: DataFrame, concept_relationship: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The map with every outdated target replaced, and its outdated rows without a replacement.

    A row with several replacements becomes one row for each.  All other rows stay as they
    are, repeated ones included, so a second run changes nothing.
    """
    lookup = target_replacements(source_map, concept, concept_relationship)
    joined = materialize(salted_lookup_join(source_map, lookup, ["target_concept_id"]), "refreshed_map")
    moved = F.col("new_target").isNotNull()
    new_values = {
        "target_concept_id": F.coalesce("new_target", "target_concept_id"),
        "target_vocabulary_id": F.when(moved, F.col("new_vocabulary")).otherwise(F.col("target_vocabulary_id")),
    }
    refreshed = joined.select(*[new_values.get(c, F.col(c)).alias(c) for c in source_map.columns])
    return refreshed, joined.where(F.col("outdated") & ~moved).select(*source_map.columns)
