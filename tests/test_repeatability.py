"""Jobs that must give the same result when a task or a micro-batch runs again, and inputs
that are easily misread.  All rows are made up."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

from pyspark.sql import functions as F

from termsync.functions.text import fold_text
from termsync.operators import suggestions, vocabulary_quality
from termsync.operators.components import connected_components
from termsync.operators.skew import salted_sides
from termsync.schemas import DRUG_RECORDS
from termsync.sources.map_loader import load_map_files
from termsync.streaming import drug_streams
from termsync.streaming.upsert_log import UpsertLog
from tests.test_semantics import concept_rows, map_rows


def _folder():
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


def test_salt_does_not_depend_on_row_order(spark):
    rows = spark.createDataFrame([(i, 1 if i % 3 else i) for i in range(300)], "n int, k int")
    lookup = spark.createDataFrame([(1, "a")], "k int, v string")

    def salts(df):
        left, _ = salted_sides(df, lookup, ["k"], 8)
        return {(r["n"], r["_salt"]) for r in left.collect()}

    assert salts(rows) == salts(rows.orderBy(F.desc("n")).repartition(5))
    assert len({salt for _, salt in salts(rows)}) > 3


def test_compacting_an_epoch_again_changes_nothing(spark):
    schema = spark.createDataFrame([], "k int, v string").schema
    table = UpsertLog(spark, _folder(), ["k"])
    table.write_batch(spark.createDataFrame([(1, "a"), (2, "b")], schema), 0)
    table.write_batch(spark.createDataFrame([(1, "c")], schema), 1)
    # a compaction that stopped halfway: rows without a manifest
    spark.createDataFrame([(9, "x", 1)], "k int, v string, _epoch long").write.parquet(
        f"{table.root}/compacted/snapshots/{1:012d}/rows"
    )
    for _ in range(2):
        table.compact(schema, 1)
        assert sorted(map(tuple, table.read(schema).collect())) == [(1, "c"), (2, "b")]
    table.write_batch(spark.createDataFrame([(2, "d")], schema), 2)
    assert sorted(map(tuple, table.read(schema).collect())) == [(1, "c"), (2, "d")]


def test_file_delivered_ten_days_late_keeps_its_rows(spark):
    root = _folder()
    landing, out, checkpoint = (os.path.join(root, name) for name in ("landing", "out", "checkpoint"))

    def record(number, day):
        at = dt.datetime(2024, 3, day)
        return (number, 1, "0002-1433-80", None, None, None, at.date(), 30, 1.0, "s", at, at)

    for rows in ([record(1, 20)], [record(2, 10), record(1, 20)], [record(3, 9)]):
        spark.createDataFrame(rows, DRUG_RECORDS).write.mode("append").parquet(landing)
        stream = drug_streams.read_drug_record_stream(spark, landing)
        drug_streams.stream_dedup_drug_records(stream, out, checkpoint).awaitTermination()
    assert sorted(r["record_id"] for r in drug_streams.read_distinct_records(spark, out).collect()) == [1, 2, 3]


def test_components_of_a_long_chain_a_star_and_a_cycle(spark):
    links = [(i, i + 1) for i in range(1000)] + [(5000, i) for i in range(5001, 5200)] + [(7001, 7002), (7002, 7000), (7000, 7001)]
    links += [(8000, 8000), (8001, None)]
    found = connected_components(spark.createDataFrame(links, "a long, b long"), "a", "b").collect()
    expected = {i: 0 for i in range(1001)} | {i: 5000 for i in range(5000, 5200)} | {i: 7000 for i in range(7000, 7003)}
    assert {r["node"]: r["component"] for r in found} == expected and len(found) == len(expected)


def test_text_is_folded_character_by_character(spark):
    row = spark.createDataFrame([("ΟΔΟΣ", "οδοσ", "İX", "ix")], "a string, b string, c string, d string")
    folded = row.select(*[fold_text(F.col(c)) for c in "abcd"]).first()
    assert folded[0] == folded[1] and folded[2] == folded[3]


def test_line_break_after_a_drug_code_is_reported(spark):
    concept = concept_rows(spark, [(1, "a", "Drug", "NDC", "c", None, "12345678901\n"), (2, "b", "Drug", "NDC", "c", None, "12345678902")])
    assert [r["concept_id"] for r in vocabulary_quality.ndc_concept_code_check(concept).collect()] == [1]


def test_codes_whose_target_has_no_domain_need_no_prediction(spark):
    concept = concept_rows(spark, [(10, "a", "Drug", "S", "c", "S", "A"), (11, "b", None, "S", "c", "S", "B")])
    rows = map_rows(spark, [("c1", "V", "one", 10), ("c2", "V", "two", 11), ("c3", "V", "three", 0), ("c4", "V", "four", 99)])
    assert sorted(r["source_code"] for r in suggestions.predict_source_domain(rows, concept).collect()) == ["c3", "c4"]


def test_mistyped_map_files_are_quarantined(spark):
    names = "source_code source_concept_id source_vocabulary_id source_code_description target_concept_id target_vocabulary_id valid_start_date valid_end_date invalid_reason".split()
    rows = [("a", "0", "V", "d", "12", "S", "2024-09-27", "2099-12-31", None), ("b", "0", "V", "d", "x", "S", "2024-09-27", "2099-12-31", None)]
    path = f"{_folder()}/map"
    spark.createDataFrame(rows, ", ".join(f"{n} string" for n in names)).write.parquet(path)
    loaded = load_map_files(spark, path)
    assert [r["source_code"] for r in loaded.table.collect()] == ["a"]
    assert [r["source_code"] for r in loaded.quarantine.collect()] == ["b"]

    csv = f"{_folder()}/map.csv"
    with open(csv, "w") as file:
        file.write(",".join(names) + '\n"",0,V,,1,S,2024-09-27,2099-12-31,\nb,0,V,d,1,S,2024,2099-12-31,\nc,0,V,d,1,S,2024-09-27Tjunk,2099-12-31,\n')
    loaded = load_map_files(spark, csv, "csv")
    assert [(r["source_code"], r["source_code_description"]) for r in loaded.table.collect()] == [("", None)]
    assert sorted(r["source_code"] for r in loaded.quarantine.collect()) == ["b", "c"]
