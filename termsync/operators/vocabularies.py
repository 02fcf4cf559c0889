"""The vocabulary registry steps of the sync."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from termsync.config import SyncConfig
from termsync.schemas import VOCABULARY_COLUMNS


def used_vocabulary_ids(vocabulary: DataFrame, source_map: DataFrame) -> DataFrame:
    """Distinct registry ids equal to some map vocabulary id (``_vid``); never NULL."""
    map_ids = (
        source_map.select(F.col("source_vocabulary_id").alias("_vid"))
        .where(F.col("_vid").isNotNull())
        .distinct()
    )
    return (
        vocabulary.select(F.col("vocabulary_id").alias("_vid"))
        .where(F.col("_vid").isNotNull())
        .distinct()
        .join(map_ids, "_vid", "left_semi")
    )


def prune_vocabularies(
    vocabulary: DataFrame, source_map: DataFrame, cfg: SyncConfig = SyncConfig()
) -> DataFrame:
    """Drop tagged vocabularies the map no longer uses.

    A row goes when its reference is the tag and its id is ``NOT IN`` the used ids in
    SQL's three-valued sense: a NULL id goes only when no id is used at all, and a
    NULL reference never matches the tag.  Repeated rows are kept as they are.
    """
    used = used_vocabulary_ids(vocabulary, source_map)
    none_used = ~used.exists()
    flagged = vocabulary.join(
        used.select(F.col("_vid"), F.lit(True).alias("_used")),
        F.col("vocabulary_id") == F.col("_vid"),
        "left",
    )
    not_in = F.when(F.col("vocabulary_id").isNull(), none_used).otherwise(
        F.col("_used").isNull()
    )
    remove = (F.col("vocabulary_reference") == F.lit(cfg.reference_tag)) & not_in
    return flagged.where(~F.coalesce(remove, F.lit(False))).select(*VOCABULARY_COLUMNS)


def register_vocabularies(
    vocabulary: DataFrame,
    source_map: DataFrame,
    cfg: SyncConfig = SyncConfig(),
    spark: SparkSession | None = None,
) -> DataFrame:
    """Append ``(id, id, tag, run date, 0)`` for each distinct map vocabulary id (NULL
    included) that has no registry row with that id *and* that name.

    NULL never equals, so a NULL id is appended on every run, and an id registered
    under another name gets a second row.  Existing rows are never changed.
    """
    spark = spark or vocabulary.sparkSession
    run_date = cfg.resolved_run_date(spark)
    ids = source_map.select(F.col("source_vocabulary_id").alias("_vid")).distinct()
    present = vocabulary.select(
        F.col("vocabulary_id").alias("_pid"), F.col("vocabulary_name").alias("_pname")
    )
    new_ids = ids.join(
        present,
        (F.col("_vid") == F.col("_pid")) & (F.col("_vid") == F.col("_pname")),
        "left_anti",
    )
    added = new_ids.select(
        F.col("_vid").alias("vocabulary_id"),
        F.col("_vid").alias("vocabulary_name"),
        F.lit(cfg.reference_tag).alias("vocabulary_reference"),
        F.lit(run_date).alias("vocabulary_version"),
        F.lit(0).cast("bigint").alias("vocabulary_concept_id"),
    )
    return vocabulary.select(*VOCABULARY_COLUMNS).unionByName(added)


def sync_vocabulary_table(
    vocabulary: DataFrame,
    source_map: DataFrame,
    cfg: SyncConfig = SyncConfig(),
    spark: SparkSession | None = None,
) -> DataFrame:
    """Prune, then register against the pruned registry."""
    pruned = prune_vocabularies(vocabulary, source_map, cfg)
    return register_vocabularies(pruned, source_map, cfg, spark)
