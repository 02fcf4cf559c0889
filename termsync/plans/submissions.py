"""Jobs over contributed mappings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from termsync.operators import approx as A
from termsync.operators import submissions as S
from termsync.sources.snapshots import publish_snapshot, snapshot_tables
from termsync.sources.tables import Tables
from termsync.sources.workspace import new_work_dir


def validate_mappings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Status of each contributed mapping: valid, missing_source, missing_target or not_standard."""
    t = Tables(spark, tables_dir)
    return S.validate_mappings(t.mapping_submissions, t.concept)


def accept_mapping_submissions(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the accepted mappings and the quarantine of invalid submissions; return the
    accepted table as written."""
    t = Tables(spark, tables_dir)
    out_dir = out_dir or new_work_dir(spark, "accept_mapping_submissions")
    S.quarantined_submissions(t.mapping_submissions, t.concept).write.mode("errorifexists").parquet(
        f"{out_dir}/quarantine"
    )
    S.accept_mapping_submissions(t.mapping_submissions, t.concept).write.mode("errorifexists").parquet(
        f"{out_dir}/accepted"
    )
    return spark.read.parquet(f"{out_dir}/accepted")


def conflicting_submissions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Codes for which valid contributions propose two or more targets."""
    t = Tables(spark, tables_dir)
    return S.conflicting_submissions(t.mapping_submissions, t.concept)


def submission_vs_map_diff(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each accepted contribution against the map: new code, same target or different target."""
    t = Tables(spark, tables_dir)
    accepted = S.accept_mapping_submissions(t.mapping_submissions, t.concept)
    return S.submission_vs_map_diff(accepted, t.source_to_concept_map)


def submission_contributor_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Submissions per contributor by status, with the time of the latest one."""
    t = Tables(spark, tables_dir)
    return S.submission_contributor_stats(t.mapping_submissions, t.concept)


def upsert_submissions_into_map(spark: SparkSession, tables_dir: str, out_root: str | None = None) -> DataFrame:
    """Merge the accepted contributions into the map and publish the new map as a whole
    snapshot; returns the published map."""
    t = Tables(spark, tables_dir)
    accepted = S.accept_mapping_submissions(t.mapping_submissions, t.concept)
    new_map = S.upsert_into_map(t.source_to_concept_map, accepted, t.concept)
    folder = publish_snapshot(spark, out_root or new_work_dir(spark, "map"), {"source_to_concept_map": new_map})
    return snapshot_tables(spark, folder).source_to_concept_map


def approx_distinct_codes_per_vocabulary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct local codes per vocabulary over the map and the submissions."""
    t = Tables(spark, tables_dir)
    return A.approx_distinct_codes_per_vocabulary(t.source_to_concept_map, t.mapping_submissions)
