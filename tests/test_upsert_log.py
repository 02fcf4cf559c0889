"""The stream upsert table on small made-up batches: newest wins, replays and
compaction change nothing."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import functions as F

from termsync.streaming.upsert_log import UpsertLog

SCHEMA = "k bigint, v string, ts bigint"


def _table(spark):
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    return UpsertLog(spark, os.path.join(root, "t"), ["k"], [F.col("ts").desc()])


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_newest_row_wins_and_replay_is_harmless(spark):
    table = _table(spark)
    b0 = spark.createDataFrame([(1, "a", 10), (2, "b", 10)], SCHEMA)
    b1 = spark.createDataFrame([(1, "a2", 20), (3, "c", 5), (2, "old", 1)], SCHEMA)
    table.write_batch(b0, 0)
    table.write_batch(b1, 1)
    schema = b0.schema
    expected = [(1, "a2", 20), (2, "b", 10), (3, "c", 5)]
    assert _rows(table.read(schema)) == expected
    table.write_batch(b1, 1)
    assert _rows(table.read(schema)) == expected


def test_compaction_keeps_the_table(spark):
    table = _table(spark)
    schema = spark.createDataFrame([], SCHEMA).schema
    for epoch, rows in enumerate([[(1, "a", 1)], [(1, "b", 2), (2, "x", 1)], [(2, "y", 0)]]):
        table.write_batch(spark.createDataFrame(rows, SCHEMA), epoch)
        if epoch == 1:
            table.compact(schema, 1)
    assert _rows(table.read(schema)) == [(1, "b", 2), (2, "x", 1)]
    table.write_batch(spark.createDataFrame([(3, "z", 9)], SCHEMA), 3)
    assert _rows(table.read(schema)) == [(1, "b", 2), (2, "x", 1), (3, "z", 9)]
