"""Jobs that load and check the source-to-concept map."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from termsync.config import SyncConfig
from termsync.operators import map_quality as Q
from termsync.operators.map_refresh import refreshed_map
from termsync.sources.map_loader import load_map_files, write_loaded_map
from termsync.sources.snapshots import publish_snapshot, snapshot_tables
from termsync.sources.tables import Tables, read_table
from termsync.sources.workspace import new_work_dir


def load_source_to_concept_map(
    spark: SparkSession, tables_dir: str, out_dir: str | None = None, fmt: str = "parquet"
) -> DataFrame:
    """Load the delivered map, quarantine rows that do not fit the declared schema, and
    write the map table the sync reads; returns the written table."""
    source = Tables(spark, tables_dir).path("source_to_concept_map")
    out_dir = out_dir or new_work_dir(spark, "load_source_to_concept_map")
    path = write_loaded_map(load_map_files(spark, source, fmt), out_dir)
    return read_table(spark, path, "source_to_concept_map")


def current_map_rows(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    """Map rows in force on ``as_of`` (default: the session's run date, else today)."""
    day = as_of or SyncConfig().resolved_run_date(spark)
    return Q.current_map_rows(Tables(spark, tables_dir).source_to_concept_map, day)


def map_coverage_by_vocabulary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows, codes and share of resolved rows per source vocabulary of the map."""
    t = Tables(spark, tables_dir)
    return Q.map_coverage_by_vocabulary(t.source_to_concept_map, t.concept)


def unmapped_source_codes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Map codes none of whose rows resolves to a real target."""
    t = Tables(spark, tables_dir)
    return Q.unmapped_source_codes(t.source_to_concept_map, t.concept)


def dangling_map_targets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Map rows whose target id is not a concept id."""
    t = Tables(spark, tables_dir)
    return Q.dangling_map_targets(t.source_to_concept_map, t.concept)


def nonstandard_map_targets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Map rows whose existing target is not a valid standard concept."""
    t = Tables(spark, tables_dir)
    return Q.nonstandard_map_targets(t.source_to_concept_map, t.concept)


def repeated_natural_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Natural keys held by more than one map row, each of which becomes its own concept."""
    return Q.repeated_natural_keys(Tables(spark, tables_dir).source_to_concept_map)


def one_to_many_source_codes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Local codes mapped to two or more distinct targets."""
    return Q.one_to_many_source_codes(Tables(spark, tables_dir).source_to_concept_map)


def wildcard_prefix_victims(spark: SparkSession, tables_dir: str, cfg: SyncConfig | None = None) -> DataFrame:
    """Concepts the unescaped prefix pattern treats as owned although their vocabulary lacks the literal prefix."""
    t = Tables(spark, tables_dir)
    return Q.wildcard_prefix_victims(t.concept, t.concept_relationship, cfg or SyncConfig())


def null_key_churn(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Map codes with a NULL in their natural key, which get a new concept id on every run."""
    t = Tables(spark, tables_dir)
    return Q.null_key_churn(t.source_to_concept_map, t.concept)


def description_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Concepts whose name differs from the map description only in case or white space."""
    t = Tables(spark, tables_dir)
    return Q.description_drift(t.concept, t.source_to_concept_map)


def target_fan_in(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 100 targets that the most local codes map to."""
    return Q.target_fan_in(Tables(spark, tables_dir).source_to_concept_map)


def refresh_map_targets(spark: SparkSession, tables_dir: str, out_root: str | None = None) -> DataFrame:
    """After a vocabulary release, move map rows from retired targets to the concepts that replace
    them, and return the new map.

    The map is published as a snapshot below ``out_root``, together with ``unreplaced_map_rows``:
    the outdated rows that have no replacement and need mapping by hand.
    """
    t = Tables(spark, tables_dir)
    refreshed, unreplaced = refreshed_map(t.source_to_concept_map, t.concept, t.concept_relationship)
    written = {"source_to_concept_map": refreshed, "unreplaced_map_rows": unreplaced}
    folder = publish_snapshot(spark, out_root or new_work_dir(spark, "refreshed_map"), written)
    return snapshot_tables(spark, folder).source_to_concept_map
