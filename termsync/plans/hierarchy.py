"""Graph jobs: hierarchies, mapping chains and mapping components."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from termsync.config import SyncConfig
from termsync.operators import ancestors as A
from termsync.operators import graph as G
from termsync.operators.exposures import drug_eras, exposure_dates
from termsync.operators.map_quality import current_map_rows
from termsync.sources.tables import Tables
from termsync.sources.workspace import materialize, new_work_dir


def is_a_ancestors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every ancestor of every concept along valid Is a edges, with the fewest levels."""
    return G.is_a_ancestors(Tables(spark, tables_dir).concept_relationship)


def resolve_maps_to_chains(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The final targets reached by following Maps to edges, with the fewest hops."""
    return G.resolve_maps_to_chains(Tables(spark, tables_dir).concept_relationship)


def mapping_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Connected groups of local codes that share targets, named by their smallest target."""
    return G.mapping_components(Tables(spark, tables_dir).source_to_concept_map)


def concept_ancestor_table(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the ancestors of every valid standard concept, with least and greatest levels, and return them."""
    t = Tables(spark, tables_dir)
    out_dir = out_dir or new_work_dir(spark, "concept_ancestor")
    A.concept_ancestor_table(t.concept, t.concept_relationship).write.mode("errorifexists").parquet(out_dir)
    return spark.read.parquet(out_dir)


def drug_exposure_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current drug records and distinct drugs per person, month and ancestor of the drug."""
    t = Tables(spark, tables_dir)
    return A.drug_exposure_rollup(t.drug_records, t.concept, t.concept_relationship, concept_ancestor_table(spark, tables_dir))


def drug_era_table(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the drug era table: each person's continuous use of an ingredient, across gaps of up to 30 days."""
    out_dir = out_dir or new_work_dir(spark, "drug_era")
    t = Tables(spark, tables_dir)
    ingredients = A.ingredient_descendants(t.concept, t.concept_relationship)
    in_force = current_map_rows(t.source_to_concept_map, SyncConfig().resolved_run_date(spark))
    exposures = materialize(exposure_dates(t.drug_records, t.concept, t.concept_relationship, in_force), "exposure_dates")
    eras = drug_eras(exposures, t.concept, ingredients)
    eras.write.mode("errorifexists").parquet(out_dir)
    return spark.read.parquet(out_dir)


def common_ancestor_of_targets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The nearest ancestor that all targets of a local code share, to judge how far they disagree."""
    return A.common_ancestors(Tables(spark, tables_dir).source_to_concept_map, concept_ancestor_table(spark, tables_dir))
