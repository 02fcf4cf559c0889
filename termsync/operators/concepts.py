"""The concept steps of the sync: stale rows, inserts, updates and the merge.

A concept's natural key is (concept_name, vocabulary_id, concept_code); it is compared
with a map row's (source_code_description, source_vocabulary_id, source_code).  By
default NULL never equals, so a concept with a NULL in its key is always stale, and a
map row with one is inserted again on every run.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from termsync.config import VALID_END, VALID_START, SyncConfig
from termsync.functions.predicates import differs, equal, matches_prefix
from termsync.operators.ids import assign_dense_ids, next_concept_id_value
from termsync.operators.skew import salted_lookup_join
from termsync.schemas import CONCEPT_COLUMNS
from termsync.sources.workspace import materialize


class MergeConflictError(RuntimeError):
    """Two different change rows target one concept id."""


_ORDER = ["source_vocabulary_id", "source_code", "source_code_description", "target_concept_id"]


def _date(value: _dt.date):
    return F.lit(value).cast("date")


def _map_keys(source_map: DataFrame) -> DataFrame:
    return source_map.select(
        F.col("source_code_description").alias("_k_name"),
        F.col("source_vocabulary_id").alias("_k_vocab"),
        F.col("source_code").alias("_k_code"),
    ).distinct()


def _concept_keys(concept: DataFrame) -> DataFrame:
    return concept.select(
        F.col("concept_name").alias("_k_name"),
        F.col("vocabulary_id").alias("_k_vocab"),
        F.col("concept_code").alias("_k_code"),
    ).distinct()


def _concept_matches_key(cfg: SyncConfig):
    ns = cfg.null_safe
    return (
        equal(F.col("concept_name"), F.col("_k_name"), ns)
        & equal(F.col("vocabulary_id"), F.col("_k_vocab"), ns)
        & equal(F.col("concept_code"), F.col("_k_code"), ns)
    )


def _map_matches_key(cfg: SyncConfig):
    ns = cfg.null_safe
    return (
        equal(F.col("source_code_description"), F.col("_k_name"), ns)
        & equal(F.col("source_vocabulary_id"), F.col("_k_vocab"), ns)
        & equal(F.col("source_code"), F.col("_k_code"), ns)
    )


_MAP_KEY = ["source_code_description", "source_vocabulary_id", "source_code"]


def _as_map_key():
    """The ``_k_*`` natural-key columns renamed to the map's column names."""
    return [
        F.col("_k_name").alias("source_code_description"),
        F.col("_k_vocab").alias("source_vocabulary_id"),
        F.col("_k_code").alias("source_code"),
    ]


def _without_known_keys(rows: DataFrame, concept: DataFrame, cfg: SyncConfig) -> DataFrame:
    """Map-keyed ``rows`` whose natural key no ``concept`` row has.

    With SQL equality this is a salted lookup of the distinct concept keys (so a key
    repeated across a large share of the rows does not load one task); with NULL-safe
    keys it is a plain anti join.
    """
    if cfg.null_safe:
        return rows.join(_concept_keys(concept), _map_matches_key(cfg), "left_anti")
    known = _concept_keys(concept).select(*_as_map_key(), F.lit(True).alias("_known"))
    return salted_lookup_join(rows, known, _MAP_KEY, "left").where(F.col("_known").isNull()).drop("_known")


def stale_concepts(
    concept: DataFrame, source_map: DataFrame, cfg: SyncConfig = SyncConfig()
) -> DataFrame:
    """Concepts of prefixed vocabularies whose natural key no map row has."""
    owned = concept.where(matches_prefix(F.col("vocabulary_id"), cfg.prefix, cfg.literal_prefix))
    return owned.join(_map_keys(source_map), _concept_matches_key(cfg), "left_anti").select(
        *CONCEPT_COLUMNS
    )


def delete_concepts(concept: DataFrame, stale: DataFrame) -> DataFrame:
    """``concept`` without every row whose id is a stale id; NULL ids are kept."""
    ids = stale.select(F.col("concept_id").alias("_sid")).where(F.col("_sid").isNotNull()).distinct()
    return concept.join(ids, F.col("concept_id") == F.col("_sid"), "left_anti").select(
        *CONCEPT_COLUMNS
    )


def remaining_concepts(
    concept: DataFrame, source_map: DataFrame, cfg: SyncConfig = SyncConfig()
) -> DataFrame:
    """The concept table after the delete step of a sync."""
    return delete_concepts(concept, stale_concepts(concept, source_map, cfg))


def resolve_targets(source_map: DataFrame, concept: DataFrame) -> DataFrame:
    """Each map row (repeats kept) with its target's domain and class; rows whose
    target is NULL or unknown drop out.  The target need not be standard or valid.
    Targets are skewed (a few concepts take a large share of the map), so the join is
    salted on hot targets."""
    targets = concept.select(
        F.col("concept_id").alias("target_concept_id"),
        F.col("domain_id").alias("target_domain_id"),
        F.col("concept_class_id").alias("target_concept_class_id"),
    )
    rows = source_map.select("source_code", "source_vocabulary_id", "source_code_description", "target_concept_id")
    return salted_lookup_join(rows, targets, ["target_concept_id"], "inner").select(
        "source_code",
        "source_vocabulary_id",
        "source_code_description",
        "target_concept_id",
        "target_domain_id",
        "target_concept_class_id",
    )


def _concept_row(id_col):
    return [
        id_col.alias("concept_id"),
        F.col("source_code_description").alias("concept_name"),
        F.col("target_domain_id").alias("domain_id"),
        F.col("source_vocabulary_id").alias("vocabulary_id"),
        F.col("target_concept_class_id").alias("concept_class_id"),
        F.lit(None).cast("string").alias("standard_concept"),
        F.col("source_code").alias("concept_code"),
        _date(VALID_START).alias("valid_start_date"),
        _date(VALID_END).alias("valid_end_date"),
        F.lit(None).cast("string").alias("invalid_reason"),
    ]


def inserts_after_delete(
    remaining: DataFrame,
    source_map: DataFrame,
    start: int,
    cfg: SyncConfig = SyncConfig(),
    resolved: DataFrame | None = None,
) -> DataFrame:
    """New concepts against the post-delete table ``remaining``, ids from ``start``.
    ``resolved`` may pass in ``resolve_targets(source_map, remaining)`` when it is
    already materialised."""
    resolved = resolve_targets(source_map, remaining) if resolved is None else resolved
    unknown = _without_known_keys(resolved, remaining, cfg)
    numbered = assign_dense_ids(unknown, start, _ORDER, id_col="_new_id")
    return numbered.select(*_concept_row(F.col("_new_id")))


def updates_after_delete(
    remaining: DataFrame,
    source_map: DataFrame,
    cfg: SyncConfig = SyncConfig(),
    resolved: DataFrame | None = None,
) -> DataFrame:
    """Distinct update rows for concepts whose target now has another domain or
    class; they keep their ids."""
    resolved = resolve_targets(source_map, remaining) if resolved is None else resolved
    existing = remaining.select(
        F.col("concept_id").alias("_e_id"),
        F.col("concept_name").alias("_k_name"),
        F.col("vocabulary_id").alias("_k_vocab"),
        F.col("concept_code").alias("_k_code"),
        F.col("domain_id").alias("_e_domain"),
        F.col("concept_class_id").alias("_e_class"),
    )
    ns = cfg.null_safe
    if ns:
        joined = resolved.join(existing, _map_matches_key(cfg), "inner")
    else:
        joined = salted_lookup_join(resolved, existing.select(*_as_map_key(), "_e_id", "_e_domain", "_e_class"), _MAP_KEY, "inner")
    changed = joined.where(
        differs(F.col("_e_domain"), F.col("target_domain_id"), ns)
        | differs(F.col("_e_class"), F.col("target_concept_class_id"), ns)
    )
    return changed.select(*_concept_row(F.col("_e_id"))).distinct()


def new_concepts(
    concept: DataFrame, source_map: DataFrame, cfg: SyncConfig = SyncConfig()
) -> DataFrame:
    """Rows a sync inserts: one non-standard concept per resolved map row whose natural
    key is unknown, with ids from the first free id of the table before the delete."""
    start = next_concept_id_value(concept, cfg.id_floor)
    return inserts_after_delete(remaining_concepts(concept, source_map, cfg), source_map, start, cfg)


def changed_concepts(
    concept: DataFrame, source_map: DataFrame, cfg: SyncConfig = SyncConfig()
) -> DataFrame:
    """Rows a sync updates (see :func:`updates_after_delete`)."""
    return updates_after_delete(remaining_concepts(concept, source_map, cfg), source_map, cfg)


def concept_changeset(
    concept: DataFrame, source_map: DataFrame, cfg: SyncConfig = SyncConfig()
) -> DataFrame:
    """Inserts followed by updates, as one bag."""
    start = next_concept_id_value(concept, cfg.id_floor)
    remaining = remaining_concepts(concept, source_map, cfg)
    return inserts_after_delete(remaining, source_map, start, cfg).unionByName(
        updates_after_delete(remaining, source_map, cfg)
    )


def merge_conflicts(changes: DataFrame) -> DataFrame:
    """Ids with two or more distinct change rows, compared on all ten columns."""
    return (
        changes.select(*CONCEPT_COLUMNS)
        .distinct()
        .groupBy("concept_id")
        .agg(F.count(F.lit(1)).alias("n_changes"))
        .where(F.col("n_changes") >= 2)
    )


def check_no_conflicts(changes: DataFrame) -> None:
    """Raise :class:`MergeConflictError` if an id has two different change rows."""
    sample = [r["concept_id"] for r in merge_conflicts(changes).limit(10).collect()]
    if sample:
        raise MergeConflictError(
            f"concept ids with two or more different change rows, e.g. {sample}; "
            "the merge would be ambiguous"
        )


def merge_concepts(remaining: DataFrame, changes: DataFrame, check: bool = True) -> DataFrame:
    """Upsert ``changes`` into ``remaining`` by concept id: a change row replaces every
    row with its id, and ids without one are kept.  Fails on conflicting changes."""
    if check:
        check_no_conflicts(changes)
    ids = changes.select(F.col("concept_id").alias("_cid")).where(F.col("_cid").isNotNull()).distinct()
    kept = remaining.join(ids, F.col("concept_id") == F.col("_cid"), "left_anti")
    return kept.select(*CONCEPT_COLUMNS).unionByName(changes.select(*CONCEPT_COLUMNS))


def sync_concept_table(
    concept: DataFrame, source_map: DataFrame, cfg: SyncConfig = SyncConfig()
) -> tuple[DataFrame, dict[str, DataFrame]]:
    """Run the concept part of a sync.

    Returns the new concept table and the intermediate tables (``stale``,
    ``remaining``, ``inserts``, ``updates``, ``changes``).  The post-delete table and
    the resolved map rows are each used by several steps, so they are written to the
    shared folder once instead of being recomputed (each is a shuffle join).  Inserts
    are fixed once their ids are assigned, updates are written, and they are checked for
    conflicts before they are merged.
    """
    start = next_concept_id_value(concept, cfg.id_floor)
    stale = stale_concepts(concept, source_map, cfg)
    remaining = materialize(delete_concepts(concept, stale), "sync_remaining_concepts")
    resolved = materialize(resolve_targets(source_map, remaining), "sync_resolved_map")
    inserts = inserts_after_delete(remaining, source_map, start, cfg, resolved)
    updates = materialize(updates_after_delete(remaining, source_map, cfg, resolved), "sync_updates")
    changes = inserts.unionByName(updates)
    # fresh ids are above all ids of the table, so only updates can replace rows or conflict
    merged = merge_concepts(remaining, updates, check=True).unionByName(inserts)
    return merged, {
        "stale": stale,
        "remaining": remaining,
        "inserts": inserts,
        "updates": updates,
        "changes": changes,
        "start": start,
    }


def sync_preview_by_vocabulary(
    concept: DataFrame, source_map: DataFrame, cfg: SyncConfig = SyncConfig()
) -> DataFrame:
    """Dry run of the concept step, per vocabulary: rows before, deleted, inserted,
    updated and after.  Nothing is written and no ids are assigned, so it is cheap to
    run before a sync; a NULL vocabulary is one group."""
    stale_ids = stale_concepts(concept, source_map, cfg).select(F.col("concept_id").alias("_sid")).distinct()
    remaining = delete_concepts(concept, stale_concepts(concept, source_map, cfg))
    resolved = resolve_targets(source_map, remaining)
    inserts = resolved.join(_concept_keys(remaining), _map_matches_key(cfg), "left_anti")
    updates = updates_after_delete(remaining, source_map, cfg, resolved)
    overwritten = remaining.join(
        updates.select(F.col("concept_id").alias("_uid")).distinct(), F.col("concept_id") == F.col("_uid"), "left_semi"
    )
    before = concept.groupBy("vocabulary_id").agg(F.count(F.lit(1)).alias("n_before"))
    deleted = (
        concept.join(stale_ids, F.col("concept_id") == F.col("_sid"), "left_semi")
        .groupBy("vocabulary_id")
        .agg(F.count(F.lit(1)).alias("n_deleted"))
    )
    inserted = inserts.groupBy(F.col("source_vocabulary_id").alias("vocabulary_id")).agg(
        F.count(F.lit(1)).alias("n_inserted")
    )
    updated = overwritten.groupBy("vocabulary_id").agg(F.count(F.lit(1)).alias("n_updated"))
    out = before
    for part in (deleted, inserted, updated):
        other = part.withColumnRenamed("vocabulary_id", "_v")
        out = out.join(other, F.col("vocabulary_id").eqNullSafe(F.col("_v")), "full_outer").select(
            F.coalesce(F.col("vocabulary_id"), F.col("_v")).alias("vocabulary_id"),
            *[c for c in out.columns if c != "vocabulary_id"],
            *[c for c in other.columns if c != "_v"],
        )
    counts = ["n_before", "n_deleted", "n_inserted", "n_updated"]
    out = out.select("vocabulary_id", *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in counts])
    return out.withColumn("n_after", F.col("n_before") - F.col("n_deleted") + F.col("n_inserted"))
