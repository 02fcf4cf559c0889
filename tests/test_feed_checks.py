"""The scan report, changed copies, and silent sites on made-up rows."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

from termsync.operators.scan_report import scan_columns
from termsync.plans.sync import changed_copies
from termsync.schemas import DRUG_RECORDS
from termsync.streaming.drug_streams import read_drug_record_stream
from termsync.streaming.silent_sites import read_silent_sites, stream_silent_sites


def test_scan_counts_values_as_they_are_written(spark):
    at = dt.datetime(2024, 1, 1)
    rows = [("a", 0.0, at), ("A", -0.0, at), (" \t", float("nan"), None), ("", float("nan"), at), ("é" * 200, 1.5, at), ("é" * 200, None, at), (None, None, at)]
    schema = "`a.b` string, number double, at timestamp"
    found = {r["column_name"]: tuple(r)[2:] for r in scan_columns(spark.createDataFrame(rows, schema), "t").collect()}
    assert found == {"a.b": (7, 1, 2, 5, 2, 200), "number": (7, 2, 0, 3, 2, None), "at": (7, 1, 0, 1, 6, None)}
    empty = scan_columns(spark.createDataFrame([], schema), "t").collect()
    assert len(empty) == 3 and all(tuple(r)[2:] == (0, 0, 0, 0, 0, None) for r in empty)


def test_changed_copies_lead_from_one_table_to_the_other(spark):
    before = spark.createDataFrame([(1, "a"), (1, "a"), (2, None), (3, "c"), (4, "d")], "x long, y string")
    after = spark.createDataFrame([("a", 1), (None, 2), ("C", 3), ("d", 4), ("d", 4)], "y string, x long")
    found = sorted(tuple(r) for r in changed_copies(before, after).collect())
    assert found == [(1, "a", 2, 1), (3, "C", 0, 1), (3, "c", 1, 0), (4, "d", 1, 2)]


def test_a_silence_is_reported_while_it_lasts(spark):
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    landing, out, checkpoint = (os.path.join(root, name) for name in ("landing", "out", "checkpoint"))
    start = dt.datetime(2024, 1, 1)

    def deliver(arrivals):
        rows = [(1, 1, None, None, None, "", start.date(), 1, 1.0, site, start, start + dt.timedelta(minutes=at)) for site, at in arrivals]
        spark.createDataFrame(rows, DRUG_RECORDS).coalesce(1).write.mode("append").parquet(landing)
        stream_silent_sites(read_drug_record_stream(spark, landing, 1), out, checkpoint).awaitTermination()
        return sorted((r["site_id"], (r["silent_from"] - start).seconds // 60, r["resumed_at"] and (r["resumed_at"] - start).total_seconds() // 60, r["usual_gap_seconds"]) for r in read_silent_sites(spark, out).collect())

    # "young" has only 9 gaps, and repeated rows are no arrivals
    steady = [("steady", n) for n in range(11)] * 2 + [("young", n) for n in range(10)] * 3
    assert deliver(steady) == []
    assert deliver([("other", 20)]) == []  # exactly 10 usual gaps: not yet a silence
    assert deliver([("other", 21)]) == [("steady", 10, None, 60.0)]
    assert deliver([("steady", 50), ("young", 60)]) == [("steady", 10, 50, 60.0)]
    found = deliver([("steady", 61), ("steady", 65), ("steady", 500)])
    assert found == [("steady", 10, 50, 60.0), ("steady", 65, 500, 300.0), ("young", 60, None, 360.0)]
