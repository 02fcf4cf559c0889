"""Versions and copies of drug records."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from termsync.functions.time import hours_between
from termsync.schemas import DRUG_RECORD_COLUMNS


def current_records(records: DataFrame) -> DataFrame:
    """Per ``record_id`` the row with the greatest ``loaded_at``.

    Rows that tie on ``(record_id, loaded_at)`` are copies, so any of them will do.
    Spark plans ``row_number() ... = 1`` with a partial per-task limit before the
    shuffle, so copies and old versions are dropped map-side.
    """
    latest_first = Window.partitionBy("record_id").orderBy(F.col("loaded_at").desc())
    return (
        records.withColumn("_version", F.row_number().over(latest_first))
        .where(F.col("_version") == 1)
        .drop("_version")
    )


def merge_latest_versions(current: DataFrame, new_rows: DataFrame) -> DataFrame:
    """Upsert ``new_rows`` into a current-version table by ``record_id``: a row replaces
    the stored one when its ``loaded_at`` is later.  Replaying rows changes nothing."""
    return current_records(
        current.select(*DRUG_RECORD_COLUMNS).unionByName(new_rows.select(*DRUG_RECORD_COLUMNS))
    )


def dedup_records(records: DataFrame) -> DataFrame:
    """Distinct rows over all columns (NULL equals NULL)."""
    return records.distinct()


def late_records(records: DataFrame, max_delay_hours: float = 24.0) -> DataFrame:
    """Distinct rows whose arrival is more than ``max_delay_hours`` after the event."""
    delay = hours_between(F.col("recorded_at"), F.col("loaded_at"))
    late = records.where(delay > F.lit(max_delay_hours)).distinct()
    return late.select(
        "record_id", "site_id", "recorded_at", "loaded_at", hours_between(F.col("recorded_at"), F.col("loaded_at")).alias("delay_hours")
    )
