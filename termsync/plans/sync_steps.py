"""Single steps of the sync as jobs over a folder of tables, for inspection and tests."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from termsync.config import SyncConfig
from termsync.operators import concepts as C
from termsync.operators import ids as I
from termsync.operators import relationships as R
from termsync.operators import vocabularies as V
from termsync.sources.tables import Tables


def _cfg(cfg: SyncConfig | None) -> SyncConfig:
    return cfg or SyncConfig()


def next_concept_id(spark: SparkSession, tables_dir: str, cfg: SyncConfig | None = None) -> DataFrame:
    """First free custom concept id of the concept table."""
    return I.next_concept_id(Tables(spark, tables_dir).concept, _cfg(cfg).id_floor)


def assign_concept_ids(spark: SparkSession, tables_dir: str, cfg: SyncConfig | None = None) -> DataFrame:
    """Every map row with a dense concept id from the first free id, in a fixed order."""
    t = Tables(spark, tables_dir)
    return I.assign_concept_ids(t.source_to_concept_map, t.concept, _cfg(cfg).id_floor)


def prune_vocabularies(spark: SparkSession, tables_dir: str, cfg: SyncConfig | None = None) -> DataFrame:
    """The vocabulary registry without tagged vocabularies the map no longer uses."""
    t = Tables(spark, tables_dir)
    return V.prune_vocabularies(t.vocabulary, t.source_to_concept_map, _cfg(cfg))


def register_vocabularies(spark: SparkSession, tables_dir: str, cfg: SyncConfig | None = None) -> DataFrame:
    """The vocabulary registry plus a tagged row for each unregistered map vocabulary."""
    t = Tables(spark, tables_dir)
    return V.register_vocabularies(t.vocabulary, t.source_to_concept_map, _cfg(cfg), spark)


def stale_concepts(spark: SparkSession, tables_dir: str, cfg: SyncConfig | None = None) -> DataFrame:
    """Concepts of owned vocabularies whose natural key the map no longer has."""
    t = Tables(spark, tables_dir)
    return C.stale_concepts(t.concept, t.source_to_concept_map, _cfg(cfg))


def delete_concepts(spark: SparkSession, tables_dir: str, cfg: SyncConfig | None = None) -> DataFrame:
    """The concept table without its stale concepts."""
    t = Tables(spark, tables_dir)
    return C.remaining_concepts(t.concept, t.source_to_concept_map, _cfg(cfg))


def resolve_targets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Map rows with their target's domain and class; unknown targets drop out."""
    t = Tables(spark, tables_dir)
    return C.resolve_targets(t.source_to_concept_map, t.concept)


def new_concepts(spark: SparkSession, tables_dir: str, cfg: SyncConfig | None = None) -> DataFrame:
    """The concepts one sync run would insert, with their fresh ids."""
    t = Tables(spark, tables_dir)
    return C.new_concepts(t.concept, t.source_to_concept_map, _cfg(cfg))


def changed_concepts(spark: SparkSession, tables_dir: str, cfg: SyncConfig | None = None) -> DataFrame:
    """The concept rows one sync run would overwrite because their target moved."""
    t = Tables(spark, tables_dir)
    return C.changed_concepts(t.concept, t.source_to_concept_map, _cfg(cfg))


def concept_changeset(spark: SparkSession, tables_dir: str, cfg: SyncConfig | None = None) -> DataFrame:
    """Inserts and updates of one sync run in one table."""
    t = Tables(spark, tables_dir)
    return C.concept_changeset(t.concept, t.source_to_concept_map, _cfg(cfg))


def merge_concepts(spark: SparkSession, tables_dir: str, cfg: SyncConfig | None = None) -> DataFrame:
    """The concept table after the merge step of a sync (fails on conflicting updates)."""
    t = Tables(spark, tables_dir)
    merged, _ = C.sync_concept_table(t.concept, t.source_to_concept_map, _cfg(cfg))
    return merged


def merge_conflicts(spark: SparkSession, tables_dir: str, cfg: SyncConfig | None = None) -> DataFrame:
    """Concept ids that would get two different update rows, which makes the merge fail."""
    t = Tables(spark, tables_dir)
    return C.merge_conflicts(C.concept_changeset(t.concept, t.source_to_concept_map, _cfg(cfg)))


def purge_custom_relationships(spark: SparkSession, tables_dir: str, cfg: SyncConfig | None = None) -> DataFrame:
    """Edges without a concept of an owned vocabulary at either end."""
    t = Tables(spark, tables_dir)
    return R.purge_custom_relationships(t.concept_relationship, t.concept, _cfg(cfg))


def purge_orphan_relationships(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Edges left after removing those with an end NOT IN the concept ids."""
    t = Tables(spark, tables_dir)
    return R.purge_orphan_relationships(t.concept_relationship, t.concept)


def maps_to_edges(spark: SparkSession, tables_dir: str, cfg: SyncConfig | None = None) -> DataFrame:
    """Maps to edges from local concepts to their map targets."""
    t = Tables(spark, tables_dir)
    return R.maps_to_edges(t.concept, t.source_to_concept_map, _cfg(cfg))


def maps_from_edges(spark: SparkSession, tables_dir: str, cfg: SyncConfig | None = None) -> DataFrame:
    """Reverse mapping edges from map targets back to local concepts."""
    t = Tables(spark, tables_dir)
    return R.maps_from_edges(t.concept, t.source_to_concept_map, _cfg(cfg))


def rebuild_relationships(spark: SparkSession, tables_dir: str, cfg: SyncConfig | None = None) -> DataFrame:
    """Edges after both purges, plus the mapping edges in both directions."""
    t = Tables(spark, tables_dir)
    return R.rebuild_relationships(t.concept_relationship, t.concept, t.source_to_concept_map, _cfg(cfg))


def sync_preview_by_vocabulary(spark: SparkSession, tables_dir: str, cfg: SyncConfig | None = None) -> DataFrame:
    """What the next sync would do to the concept table, per vocabulary, without running it."""
    t = Tables(spark, tables_dir)
    return C.sync_preview_by_vocabulary(t.concept, t.source_to_concept_map, _cfg(cfg))
