"""The concept_relationship steps of the sync: purges and mapping edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from termsync.config import VALID_END, VALID_START, SyncConfig
from termsync.functions.predicates import matches_prefix
from termsync.operators.skew import salted_lookup_join
from termsync.schemas import RELATIONSHIP_COLUMNS

MAPS_TO = "Maps to"


def _edge_columns():
    return [
        F.lit(VALID_START).cast("date").alias("valid_start_date"),
        F.lit(VALID_END).cast("date").alias("valid_end_date"),
        F.lit(None).cast("string").alias("invalid_reason"),
    ]


def flag_ends(rel: DataFrame, lookup: DataFrame, flags: list[str]) -> DataFrame:
    """Attach ``flags`` of ``lookup`` (keyed by ``concept_id``, one row per id) to both
    ends of every edge, as ``<flag>_1`` and ``<flag>_2``.

    Hub concepts sit at an end of a large share of the edges, so each end is looked up
    with a salted join (see :mod:`termsync.operators.skew`).  Both ends are counted on the
    edges as given, so the first lookup isn't run once more to prepare the second.
    """
    out = rel
    for end in ("1", "2"):
        side = lookup.select(
            F.col("concept_id").alias(f"concept_id_{end}"), *[F.col(f).alias(f"{f}_{end}") for f in flags]
        )
        out = salted_lookup_join(out, side, [f"concept_id_{end}"], "left", counted=rel)
    return out


def prefixed_concept_ids(concept: DataFrame, cfg: SyncConfig = SyncConfig()) -> DataFrame:
    """Distinct non-null ids of concepts whose vocabulary matches the prefix (``_pid``)."""
    return (
        concept.where(matches_prefix(F.col("vocabulary_id"), cfg.prefix, cfg.literal_prefix))
        .select(F.col("concept_id").alias("_pid"))
        .where(F.col("_pid").isNotNull())
        .distinct()
    )


def purge_custom_relationships(
    rel: DataFrame, concept: DataFrame, cfg: SyncConfig = SyncConfig()
) -> DataFrame:
    """Edges with no prefixed concept at either end, whatever the relationship."""
    ids = prefixed_concept_ids(concept, cfg).select(F.col("_pid").alias("concept_id"), F.lit(True).alias("_custom"))
    flagged = flag_ends(rel, ids, ["_custom"])
    return flagged.where(F.col("_custom_1").isNull() & F.col("_custom_2").isNull()).select(*RELATIONSHIP_COLUMNS)


def _not_in_flags(concept: DataFrame):
    """``(is_empty, has_null)`` scalar subqueries over the concept ids."""
    is_empty = ~concept.exists()
    has_null = concept.where(F.col("concept_id").isNull()).exists()
    return is_empty, has_null


def _keeps_under_not_in(is_empty, has_null, present_1, present_2):
    """True unless ``concept_id_1 NOT IN ids OR concept_id_2 NOT IN ids`` is TRUE."""
    both_known = (F.col("concept_id_1").isNull() | present_1) & (
        F.col("concept_id_2").isNull() | present_2
    )
    return F.when(is_empty, F.lit(False)).when(has_null, F.lit(True)).otherwise(both_known)


def purge_orphan_relationships(rel: DataFrame, concept: DataFrame) -> DataFrame:
    """Remove edges with an end ``NOT IN`` the concept ids, three-valued.

    An empty concept table removes every edge.  A NULL concept id makes every ``NOT IN``
    unknown, so nothing is removed.  Otherwise an edge goes when a non-null end is not
    an id; a NULL end alone never removes it.
    """
    ids = concept.select("concept_id").where(F.col("concept_id").isNotNull()).distinct().withColumn("_known", F.lit(True))
    is_empty, has_null = _not_in_flags(concept)
    joined = flag_ends(rel, ids, ["_known"])
    keep = _keeps_under_not_in(
        is_empty, has_null, F.col("_known_1").isNotNull(), F.col("_known_2").isNotNull()
    )
    return joined.where(keep).select(*RELATIONSHIP_COLUMNS)


def _concept_map_pairs(concept: DataFrame, source_map: DataFrame) -> DataFrame:
    """Pairs of a concept row and a map row with equal code and vocabulary; NULL never
    equals, and repeats on either side multiply.  Salted on hot (code, vocabulary)."""
    c = concept.select(
        F.col("concept_id").alias("_cid"),
        F.col("concept_code").alias("source_code"),
        F.col("vocabulary_id").alias("source_vocabulary_id"),
    )
    m = source_map.select("source_code", "source_vocabulary_id", "target_concept_id")
    return salted_lookup_join(m, c, ["source_code", "source_vocabulary_id"], "inner")


def maps_to_edges(concept: DataFrame, source_map: DataFrame, cfg: SyncConfig = SyncConfig()) -> DataFrame:
    """``(local concept, map target, 'Maps to')`` for every concept/map pair."""
    return _concept_map_pairs(concept, source_map).select(
        F.col("_cid").alias("concept_id_1"),
        F.col("target_concept_id").alias("concept_id_2"),
        F.lit(MAPS_TO).alias("relationship_id"),
        *_edge_columns(),
    )


def maps_from_edges(concept: DataFrame, source_map: DataFrame, cfg: SyncConfig = SyncConfig()) -> DataFrame:
    """The reverse edges ``(map target, local concept, reverse label)``."""
    return _concept_map_pairs(concept, source_map).select(
        F.col("target_concept_id").alias("concept_id_1"),
        F.col("_cid").alias("concept_id_2"),
        F.lit(cfg.reverse_label).alias("relationship_id"),
        *_edge_columns(),
    )


def mapping_edges(concept: DataFrame, source_map: DataFrame, cfg: SyncConfig = SyncConfig()) -> DataFrame:
    """Both mapping edges of each concept/map pair from a single join."""
    pairs = _concept_map_pairs(concept, source_map)
    both = F.array(
        F.struct(
            F.col("_cid").alias("concept_id_1"),
            F.col("target_concept_id").alias("concept_id_2"),
            F.lit(MAPS_TO).alias("relationship_id"),
        ),
        F.struct(
            F.col("target_concept_id").alias("concept_id_1"),
            F.col("_cid").alias("concept_id_2"),
            F.lit(cfg.reverse_label).alias("relationship_id"),
        ),
    )
    return pairs.select(F.inline(both)).select(
        "concept_id_1", "concept_id_2", "relationship_id", *_edge_columns()
    )


def purge_relationships(rel: DataFrame, concept: DataFrame, cfg: SyncConfig = SyncConfig()) -> DataFrame:
    """Both purges against the same concept table, with one lookup join per end.

    Equivalent to :func:`purge_custom_relationships` followed by
    :func:`purge_orphan_relationships`.
    """
    prefixed = F.coalesce(
        matches_prefix(F.col("vocabulary_id"), cfg.prefix, cfg.literal_prefix), F.lit(False)
    )
    ends = (
        concept.where(F.col("concept_id").isNotNull())
        .groupBy("concept_id")
        .agg(F.max(prefixed).alias("_custom"))
        .withColumn("_known", F.lit(True))
    )
    is_empty, has_null = _not_in_flags(concept)
    joined = flag_ends(rel, ends, ["_custom", "_known"])
    custom = F.coalesce(F.col("_custom_1"), F.lit(False)) | F.coalesce(F.col("_custom_2"), F.lit(False))
    keep = ~custom & _keeps_under_not_in(
        is_empty, has_null, F.col("_known_1").isNotNull(), F.col("_known_2").isNotNull()
    )
    return joined.where(keep).select(*RELATIONSHIP_COLUMNS)


def rebuild_relationships(
    rel: DataFrame, concept: DataFrame, source_map: DataFrame, cfg: SyncConfig = SyncConfig()
) -> DataFrame:
    """Purge custom and orphan edges, then append the mapping edges in both directions
    without removing duplicates."""
    return purge_relationships(rel, concept, cfg).unionByName(mapping_edges(concept, source_map, cfg))
