"""Publish several tables together as one snapshot.

Parquet tables cannot be changed in place, and a table cannot be overwritten while it is
read.  A sync therefore writes all of its tables into a new snapshot folder and writes a
small manifest last.  Readers only take snapshots that have a manifest, so the previous
snapshot stays readable until the new one is complete, and a run that stops half way
leaves nothing visible.
"""

from __future__ import annotations

import datetime as _dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from termsync.sources.tables import Tables

_MANIFEST = "_manifest"
_MANIFEST_SCHEMA = T.StructType(
    [
        T.StructField("snapshot_id", T.StringType()),
        T.StructField("tables", T.ArrayType(T.StringType())),
        T.StructField("published_at", T.TimestampType()),
    ]
)


def new_snapshot_id() -> str:
    """A new snapshot id that sorts after earlier ones."""
    stamp = _dt.datetime.now(_dt.timezone.utc).strftime("%Y%m%dT%H%M%S%f")
    return f"{stamp}-{uuid.uuid4().hex[:8]}"


def begin_snapshot(root: str, snapshot_id: str | None = None) -> str:
    """Folder for a new snapshot below ``root``; nothing is visible until committed."""
    snapshot_id = snapshot_id or new_snapshot_id()
    return f"{root.rstrip('/')}/snapshots/{snapshot_id}"


def write_snapshot_table(folder: str, name: str, df: DataFrame, append: bool = False) -> None:
    """Write one table of an uncommitted snapshot, or ``append`` further rows to it."""
    df.write.mode("append" if append else "errorifexists").parquet(f"{folder}/{name}")


def commit_snapshot(spark: SparkSession, folder: str, names: list[str]) -> str:
    """Mark a snapshot complete by writing its manifest, after all its tables."""
    snapshot_id = folder.rstrip("/").rsplit("/", 1)[-1]
    manifest = spark.createDataFrame(
        [(snapshot_id, sorted(names), _dt.datetime.now(_dt.timezone.utc))],
        _MANIFEST_SCHEMA,
    )
    manifest.coalesce(1).write.mode("errorifexists").json(f"{folder}/{_MANIFEST}")
    return folder


def publish_snapshot(
    spark: SparkSession,
    root: str,
    tables: dict[str, DataFrame],
    snapshot_id: str | None = None,
) -> str:
    """Write ``tables`` below ``root/snapshots/<id>/`` and mark the snapshot complete.

    Returns the snapshot folder.  The manifest is written only after every table has
    been written, so a reader never sees part of a snapshot.
    """
    folder = begin_snapshot(root, snapshot_id)
    for name, df in tables.items():
        write_snapshot_table(folder, name, df)
    return commit_snapshot(spark, folder, list(tables))


def latest_snapshot(spark: SparkSession, root: str) -> str | None:
    """Folder of the newest complete snapshot under ``root``, or ``None``."""
    pattern = f"{root.rstrip('/')}/snapshots/*/{_MANIFEST}"
    try:
        manifests = spark.read.schema(_MANIFEST_SCHEMA).json(pattern)
        row = manifests.agg(F.max("snapshot_id").alias("id")).first()
    except Exception as exc:  # no snapshot has been published yet
        if "PATH_NOT_FOUND" in str(exc) or "does not exist" in str(exc):
            return None
        raise
    if row is None or row["id"] is None:
        return None
    return f"{root.rstrip('/')}/snapshots/{row['id']}"


def snapshot_tables(spark: SparkSession, folder: str) -> Tables:
    """The tables of one published snapshot folder."""
    return Tables(spark, folder, suffix="")
