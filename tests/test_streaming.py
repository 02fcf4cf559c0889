"""Streaming jobs on small made-up feeds delivered in two files with a restart in
between: the results equal the batch jobs over the same rows."""

from __future__ import annotations

import datetime as dt
import os
import tempfile
from collections import Counter

from pyspark.sql import functions as F

from termsync.operators import drug_reports, ndc, records
from termsync.schemas import CONCEPT, DRUG_RECORDS
from termsync.streaming import drug_streams as DS

T0 = dt.datetime(2024, 1, 1, 8, 0, 0)


def _record(rid, code, site, hours, loaded_after=1.0, quantity=1.0):
    recorded = T0 + dt.timedelta(hours=hours)
    loaded = recorded + dt.timedelta(hours=loaded_after)
    return (rid, rid % 3, code, None, None, "drug", recorded.date(), 30, quantity, site, recorded, loaded)


# Made-up feed: valid, padded, malformed and NULL codes, an exact copy, a later
# correction of record 2, and a record that arrives late.
FIRST = [
    _record(1, "0002-3227-30", "north", 0),
    _record(2, " 00002322730 ", "north", 1),
    _record(2, " 00002322730 ", "north", 1),
    _record(3, "n/a", "south", 2),
    _record(4, None, "south", 3),
]
SECOND = [
    _record(2, " 00002322730 ", "north", 1, loaded_after=30.0, quantity=2.0),
    _record(5, "12345-678-90", "south", 40),
    _record(6, "1234567890", "north", 41),
    _record(7, "0002-3227-30", "north", -50, loaded_after=100.0),
]


def _concepts(spark):
    start, end = dt.date(1970, 1, 1), dt.date(2099, 12, 31)
    rows = [(500, "drug a", "Drug", "NDC", "11-digit NDC", None, "00002322730", start, end, None),
            (501, "drug b", "Drug", "NDC", "11-digit NDC", None, "12345067890", start, end, None)]
    return spark.createDataFrame(rows, CONCEPT)


def _deliver(spark, landing, rows):
    spark.createDataFrame(rows, DRUG_RECORDS).coalesce(1).write.mode("append").parquet(landing)


def _bag(df):
    return Counter(tuple(r) for r in df.collect())


def _folders():
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    return [os.path.join(root, n) for n in ("landing", "out", "checkpoint")]


def test_stream_map_drug_records_survives_restart(spark):
    landing, out, ckpt = _folders()
    concept = _concepts(spark)
    for batch in (FIRST, SECOND):
        _deliver(spark, landing, batch)
        DS.stream_map_drug_records(DS.read_drug_record_stream(spark, landing), concept, out, ckpt).awaitTermination()
    batch = ndc.match_ndc(spark.createDataFrame(FIRST + SECOND, DRUG_RECORDS), concept)
    assert _bag(DS.read_mapped_drug_records(spark, out).select(*batch.columns)) == _bag(batch)


def test_stream_dedup_and_latest_versions(spark):
    landing, out, ckpt = _folders()
    target, ckpt2 = out + "_latest", ckpt + "_latest"
    for batch in (FIRST, SECOND):
        _deliver(spark, landing, batch)
        DS.stream_dedup_drug_records(DS.read_drug_record_stream(spark, landing), out, ckpt).awaitTermination()
        DS.stream_latest_drug_versions(DS.read_drug_record_stream(spark, landing), target, ckpt2).awaitTermination()
    all_rows = spark.createDataFrame(FIRST + SECOND, DRUG_RECORDS)
    assert _bag(DS.read_distinct_records(spark, out)) == _bag(records.dedup_records(all_rows))
    latest = DS.read_latest_versions(spark, target)
    assert _bag(latest) == _bag(records.current_records(all_rows))
    assert latest.where(F.col("record_id") == 2).first()["quantity"] == 2.0


def test_stream_site_match_rate(spark):
    landing, target, ckpt = _folders()
    concept = _concepts(spark)
    for batch in (FIRST, SECOND):
        _deliver(spark, landing, batch)
        DS.stream_site_match_rate(DS.read_drug_record_stream(spark, landing), target, ckpt).awaitTermination()
    expected = drug_reports.site_match_rate(spark.createDataFrame(FIRST + SECOND, DRUG_RECORDS), concept)
    assert _bag(DS.read_site_match_rate(spark, target, concept)) == _bag(expected)


def test_stream_daily_counts_keep_on_time_rows(spark):
    landing, target, ckpt = _folders()
    concept = _concepts(spark)
    for batch in (FIRST, SECOND):
        _deliver(spark, landing, batch)
        DS.stream_daily_drug_counts(DS.read_drug_record_stream(spark, landing), concept, target, ckpt).awaitTermination()
    got = {(r["day"], r["drug_concept_id"]): r["n_records"] for r in DS.read_daily_drug_counts(spark, target).collect()}
    # every row is at most seven days late, so nothing may be dropped
    assert got == {(dt.date(2024, 1, 1), 500): 4, (dt.date(2024, 1, 3), 501): 1, (dt.date(2023, 12, 30), 500): 1}


def test_daily_counts_run_one_micro_batch_per_delivery(spark):
    landing, target, ckpt = _folders()
    for batch in (FIRST, SECOND):
        _deliver(spark, landing, batch)
        DS.stream_daily_drug_counts(DS.read_drug_record_stream(spark, landing), _concepts(spark), target, ckpt).awaitTermination()
    assert len(os.listdir(os.path.join(target, "epochs"))) == 2
    assert spark.conf.get("spark.sql.streaming.noDataMicroBatches.enabled") == "true"


def test_site_match_rate_keeps_no_running_state(spark):
    landing, target, ckpt = _folders()
    concept = _concepts(spark)
    for batch in (FIRST, SECOND, FIRST):
        _deliver(spark, landing, batch)
        stream = DS.read_drug_record_stream(spark, landing)
        DS.stream_site_match_rate(stream, target, ckpt, compact_every=1).awaitTermination()
    expected = drug_reports.site_match_rate(spark.createDataFrame(FIRST + SECOND + FIRST, DRUG_RECORDS), concept)
    assert _bag(DS.read_site_match_rate(spark, target, concept)) == _bag(expected)
    assert not os.path.exists(os.path.join(ckpt, "state"))


def test_latest_versions_with_compaction_after_every_epoch(spark):
    landing, target, ckpt = _folders()
    for batch in (FIRST, SECOND):
        _deliver(spark, landing, batch)
        stream = DS.read_drug_record_stream(spark, landing, max_files_per_trigger=1)
        DS.stream_latest_drug_versions(stream, target, ckpt, compact_every=1).awaitTermination()
    all_rows = spark.createDataFrame(FIRST + SECOND, DRUG_RECORDS)
    assert _bag(DS.read_latest_versions(spark, target)) == _bag(records.current_records(all_rows))


def test_stream_validate_submissions_survives_restart(spark):
    from termsync.operators.submissions import validate_mappings
    from termsync.schemas import MAPPING_SUBMISSIONS
    from termsync.streaming import submission_streams as SS

    landing, out, ckpt = _folders()
    concept = _concepts(spark).union(
        spark.createDataFrame(
            [(10, "std", "Drug", "STD", "Ingredient", "S", "s", dt.date(1970, 1, 1), dt.date(2099, 12, 31), None)], CONCEPT
        )
    )
    # made-up submissions: valid, blank source, missing target, non-standard target
    rows = [
        (1, "north", "A1", "CH_X", "a", 10, T0, None),
        (2, "north", " \t", "CH_X", "b", 10, T0, None),
        (3, "south", "C3", "CH_X", "c", None, T0, None),
        (4, "south", "D4", None, "d", 500, T0, None),
    ]
    for part in (rows[:2], rows[2:]):
        spark.createDataFrame(part, MAPPING_SUBMISSIONS).coalesce(1).write.mode("append").parquet(landing)
        SS.stream_validate_submissions(SS.read_submission_stream(spark, landing), concept, out, ckpt).awaitTermination()
    expected = validate_mappings(spark.createDataFrame(rows, MAPPING_SUBMISSIONS), concept)
    got = SS.read_validated_submissions(spark, out)
    assert _bag(got) == _bag(expected)
    assert sorted(r["status"] for r in got.collect()) == ["missing_source", "missing_target", "not_standard", "valid"]
