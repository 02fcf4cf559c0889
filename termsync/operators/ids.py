"""Custom concept ids: the first free id, and dense ids in a fixed order.

Spark has no sequence object.  A global ``row_number()`` runs in one task, and
``monotonically_increasing_id()`` leaves gaps that depend on partitioning.  Dense ids are
therefore assigned in three distributed steps: range-partition the rows on the sort
key, number the rows inside each sorted partition, and add the sizes of all earlier
partitions.  Only one small row per partition is broadcast.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from termsync.config import ID_FLOOR
from termsync.sources.workspace import materialize

# monotonically_increasing_id() puts the partition index above bit 33.
_PARTITION_SHIFT = 33


def next_concept_id(concept: DataFrame, floor: int = ID_FLOOR) -> DataFrame:
    """One row: ``greatest(floor, max(concept_id) + 1)``; NULL ids are ignored and an
    empty table gives ``floor``."""
    return concept.agg(
        F.greatest(F.lit(floor).cast("bigint"), F.max("concept_id") + F.lit(1))
        .cast("bigint")
        .alias("next_id")
    )


def next_concept_id_value(concept: DataFrame, floor: int = ID_FLOOR) -> int:
    """The first free id as a Python int (one value reaches the Spark driver)."""
    return int(next_concept_id(concept, floor).first()["next_id"])


def assign_dense_ids(
    df: DataFrame,
    start: int | Column,
    order: list[str],
    id_col: str = "concept_id",
    num_partitions: int | None = None,
) -> DataFrame:
    """Add ``id_col`` = ``start``, ``start + 1``, ... in ascending ``order``, NULLs last.

    Strings compare by their UTF-8 bytes.  Rows equal in every ``order`` column may
    receive their ids in any order among themselves.  A unique tie-breaker is added
    to the range-partitioning key, so even a key held by a large share of the rows is
    spread over many tasks.  The tie-breakers are written to the shared folder before the
    rows are sorted, and the numbered rows before the partition sizes are counted, so
    every pass sees the same numbers even if executors are lost in between.
    """
    spark = df.sparkSession
    n = num_partitions or max(1, int(spark.conf.get("spark.sql.shuffle.partitions")))
    keys = [F.col(c).asc_nulls_last() for c in order]
    columns = df.columns
    numbered = (
        materialize(df.withColumn("_tie", F.monotonically_increasing_id()), "id_rows")
        .repartitionByRange(n, *keys, F.col("_tie"))
        .sortWithinPartitions(*keys, F.col("_tie"))
        .withColumn("_pos", F.monotonically_increasing_id())
        .drop("_tie")
    )
    numbered = materialize(numbered, "dense_ids")
    part = F.shiftright(F.col("_pos"), _PARTITION_SHIFT)
    numbered = numbered.withColumn("_part", part).withColumn(
        "_local", F.col("_pos") - F.shiftleft(F.col("_part"), _PARTITION_SHIFT)
    )
    sizes = numbered.groupBy("_part").agg(F.count(F.lit(1)).alias("_size"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select(
        "_part", F.coalesce(F.sum("_size").over(before), F.lit(0)).alias("_offset")
    )
    first = start if isinstance(start, Column) else F.lit(int(start))
    return numbered.join(F.broadcast(offsets), "_part").select(
        *columns,
        (first.cast("bigint") + F.col("_offset") + F.col("_local")).alias(id_col),
    )


def assign_concept_ids(
    source_map: DataFrame, concept: DataFrame, floor: int = ID_FLOOR
) -> DataFrame:
    """Every map row (repeats kept) with a dense id from the first free concept id, in
    order of (vocabulary, code, description, target)."""
    start = next_concept_id_value(concept, floor)
    rows = source_map.select(
        "source_code", "source_vocabulary_id", "source_code_description", "target_concept_id"
    )
    return assign_dense_ids(
        rows,
        start,
        ["source_vocabulary_id", "source_code", "source_code_description", "target_concept_id"],
    )
