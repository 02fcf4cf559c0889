"""Jobs that check the vocabulary, concept and concept_relationship tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from termsync.operators import vocabulary_quality as Q
from termsync.sources.tables import Tables
from termsync.sources.workspace import new_work_dir

_VIEW_COLUMNS = [
    "concept_id",
    "vocabulary_id",
    "concept_code",
    "concept_name",
    "target_concept_id",
    "target_name",
    "target_domain_id",
    "target_vocabulary_id",
    "target_standard_concept",
]


def duplicate_vocabulary_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Vocabulary ids held by two or more registry rows."""
    return Q.duplicate_vocabulary_ids(Tables(spark, tables_dir).vocabulary)


def duplicate_concept_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Concept ids held by two or more concept rows."""
    return Q.duplicate_concept_ids(Tables(spark, tables_dir).concept)


def missing_reverse_edges(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mapping edges that lack their reverse edge."""
    return Q.missing_reverse_edges(Tables(spark, tables_dir).concept_relationship)


def repeated_relationships(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Edges stored more than once."""
    return Q.repeated_relationships(Tables(spark, tables_dir).concept_relationship)


def orphan_relationships(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Edges with an end that is NULL or not a concept id, and which end it is."""
    t = Tables(spark, tables_dir)
    return Q.orphan_relationships(t.concept_relationship, t.concept)


def custom_id_range_usage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How the custom id range is used: count, bounds, gaps and the next id."""
    return Q.custom_id_range_usage(Tables(spark, tables_dir).concept)


def custom_concept_mapping_view(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the flat export partitioned by vocabulary and return it as written."""
    t = Tables(spark, tables_dir)
    out_dir = out_dir or new_work_dir(spark, "custom_concept_mapping_view")
    view = Q.custom_concept_mapping_view(t.concept, t.concept_relationship)
    view.write.mode("errorifexists").partitionBy("vocabulary_id").parquet(out_dir)
    return spark.read.schema(view.schema).parquet(out_dir).select(*_VIEW_COLUMNS)


def ndc_concept_code_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Drug-code concepts whose code is malformed or shared by several concepts."""
    return Q.ndc_concept_code_check(Tables(spark, tables_dir).concept)


def concept_domain_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Concept counts per vocabulary, domain and standard flag."""
    return Q.concept_domain_profile(Tables(spark, tables_dir).concept)
