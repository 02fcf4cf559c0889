"""The exposure and era tables, the map refresh, the safe sync loop and the id crosswalk on made-up rows."""

from __future__ import annotations

import datetime as dt
import os
from types import SimpleNamespace

import pytest

from termsync.operators.concepts import MergeConflictError, sync_concept_table
from termsync.operators.exposures import drug_eras, drug_exposures, exposure_dates
from termsync.operators.map_refresh import refreshed_map
from termsync.plans import sync
from termsync.schemas import DRUG_RECORDS
from termsync.sources import workspace
from tests.test_semantics import concept_rows, edge_rows, map_rows, standard, vocab_rows

DAY = dt.date(2024, 3, 1)
CODE = "00002143380"


def _record(number, code, local=None, vocabulary="L", days=30, loaded=1):
    at = dt.datetime(2024, 3, loaded)
    return (number, 7, code, local, vocabulary, None, DAY, days, 1.0, "s", at, at)


def test_exposures_by_drug_code_then_local_code(spark):
    concept = concept_rows(
        spark,
        [
            (0, "No matching concept", "Drug", "None", "c", "S", "0"),
            (1, "a", "Drug", "RxNorm", "c", "S", "a"),
            (2, "b", "Drug", "RxNorm", "c", "S", "b"),
            (3, "not a drug", "Device", "RxNorm", "c", "S", "c"),
            (20, "code", "Drug", "NDC", "c", None, CODE),
            (21, "same code", "Drug", "NDC", "c", None, CODE),
            (22, "leads to a device", "Drug", "NDC", "c", None, "00002143381"),
        ],
    )
    edges = edge_rows(spark, [(20, 1, "Maps to"), (21, 1, "Maps to"), (21, 2, "Maps to"), (22, 3, "Maps to")])
    in_force = map_rows(spark, [("x", "L", "d", 2), ("x", "L", "again", 2), ("x", "L", "d", 3), ("y", None, "d", 1), ("z", "L", "d", 0)])
    records = [
        _record(1, None, "x"),
        _record(1, CODE, "x", loaded=2),
        _record(1, CODE, "x", loaded=2),
        _record(2, "00002143381", "x", days=0),
        _record(3, "n/a", "y", None, days=None),
        _record(4, None, "z", days=1),
    ]
    found = drug_exposures(spark.createDataFrame(records, DRUG_RECORDS), concept, edges, in_force)
    last = dt.date(2024, 3, 30)
    assert sorted(map(tuple, found.select("record_id", "drug_concept_id", "drug_exposure_end_date", "drug_source_concept_id").collect())) == [
        (1, 1, last, 20),
        (1, 2, last, 20),
        (2, 2, DAY, 22),
        (3, 0, DAY, 0),
        (4, 0, DAY, 0),
    ]


def test_exposures_write_only_needed_columns_of_records(spark):
    concept = concept_rows(spark, [(1, "a", "Drug", "RxNorm", "c", "S", "a")])
    with workspace.intermediate_folders() as made:
        drug_exposures(spark.createDataFrame([_record(1, CODE)], DRUG_RECORDS), concept, edge_rows(spark, [(1, 1, "Maps to")]), map_rows(spark, [("x", "L", "d", 1)]))
    written = [spark.read.parquet(folder).columns for folder in made if "key_counts" not in folder]
    assert len(written) == 1 and not {"drug_source_name", "recorded_at", "site_id", "ndc_542"} & set(written[0])


def test_eras_need_only_persons_drugs_and_dates(spark):
    concept = concept_rows(spark, [(1, "a", "Drug", "RxNorm", "c", "S", "a"), (5, "code", "Drug", "NDC", "c", None, CODE)])
    tables = concept, edge_rows(spark, [(5, 1, "Maps to")]), map_rows(spark, [("x", "L", "d", 1)])
    records = spark.createDataFrame([_record(1, CODE), _record(1, CODE, loaded=2), _record(2, None, "x"), _record(3, None)], DRUG_RECORDS)
    found = exposure_dates(records, *tables)
    assert found.columns == ["person_id", "drug_concept_id", "drug_exposure_start_date", "drug_exposure_end_date"]
    known = drug_exposures(records, *tables).where("drug_concept_id != 0").select(*found.columns)
    assert sorted(map(tuple, found.collect())) == sorted(map(tuple, known.collect())) and known.count() == 2
    with workspace.intermediate_folders() as made:
        exposure_dates(records, *tables)
    written = spark.read.parquet(next(folder for folder in made if "current_drug_records" in folder))
    assert "record_id" not in written.columns and "drug_source_value" not in written.columns


def test_only_records_with_a_local_code_are_moved_to_look_it_up(spark, capsys):
    concept = concept_rows(spark, [(i, "a", "Drug", "RxNorm", "c", "S", str(i)) for i in (1, 2, 3)] + [(5, "code", "Drug", "NDC", "c", None, CODE)])
    records = [_record(1, CODE, "x"), _record(2, CODE), _record(3, None, "x"), _record(4, None, "x", None), _record(5, None, "gone"), _record(6, None)]
    tables = concept, edge_rows(spark, [(5, 1, "Maps to")]), map_rows(spark, [("x", "L", "d", 2), ("x", "L", "d", 3)])
    found = exposure_dates(spark.createDataFrame(records, DRUG_RECORDS), *tables)
    assert sorted(r["drug_concept_id"] for r in found.collect()) == [1, 1, 2, 3]
    found.explain()
    plan = capsys.readouterr().out
    with_code, without = plan[plan.index("Union") :].split("FileScan parquet", 2)[1:]
    assert "IsNotNull(local_code)" in with_code and "IsNull(local_code)" in without


def test_outdated_targets_move_to_the_next_valid_standard_concepts(spark):
    good = [(i, "n", "Drug", f"V{i}", "c", "S", str(i)) for i in (1, 2, 3)]
    concept = concept_rows(spark, good + [(i, "n", "Drug", "OLD", "c", None, str(i)) for i in (10, 11, 12, 13)])
    edges = edge_rows(
        spark,
        [(10, 11, "Maps to"), (11, 10, "Maps to"), (11, 1, "Maps to"), (1, 2, "Maps to"), (10, 3, "Maps to"), (10, 3, "Maps to"), (12, 13, "Maps to"), (99, 2, "Maps to")],
    )
    targets = {"two": 10, "gone": 99, "none": 12, "fine": 1, "zero": 0, "null": None}
    rows = [(code, "V", "d", target) for code, target in targets.items()] + [("gone", "V", "d", 99)]
    refreshed, unreplaced = refreshed_map(map_rows(spark, rows), concept, edges)
    found = sorted((r["source_code"], r["target_concept_id"] or -1, r["target_vocabulary_id"]) for r in refreshed.collect())
    assert found == [
        ("fine", 1, None), ("gone", 2, "V2"), ("gone", 2, "V2"), ("none", 12, None), ("null", -1, None),
        ("two", 1, "V1"), ("two", 3, "V3"), ("zero", -1, None),
    ]
    assert [r["source_code"] for r in unreplaced.collect()] == ["none"]
    again, _ = refreshed_map(refreshed, concept, edges)
    assert sorted(map(str, again.collect())) == sorted(map(str, refreshed.collect()))


def test_safe_sync_settles_or_stops_on_a_conflict(spark):
    vocabulary, edges = vocab_rows(spark, [("STD", "Std", "external")]), edge_rows(spark, [])
    clean = map_rows(spark, [("a", "CH_X", None, 10), ("b", "CH_X", "two", 11)])
    runs = sync.repeat_safe_sync(spark, (vocabulary, concept_rows(spark, standard(spark)), edges), clean)
    assert [tuple(r) for r in runs.collect()] == [(1, "changed", None, 0, 2, 0), (2, "stable", 1, 0, 0, 0)]

    known = concept_rows(spark, standard(spark) + [(2_000_000_000, "d", "Device", "CH_X", "c", None, "k")])
    torn = map_rows(spark, [("k", "CH_X", "d", 10), ("k", "CH_X", "d", 11)])
    runs = sync.repeat_safe_sync(spark, (vocabulary, known, edges), torn)
    assert [tuple(r) for r in runs.collect()] == [(1, "conflict", None, None, None, None)]


def test_deleted_ids_lead_to_the_ids_of_the_same_code(spark):
    def row(number, name, vocabulary, code):
        return (number, name, "Drug", vocabulary, "c", None, code)

    before = concept_rows(spark, [row(1, "old", "V", "a"), row(2, "old", "V", "b"), row(3, "old", None, "a"), row(4, "kept", "V", "a")])
    after = concept_rows(spark, [row(4, "kept", "V", "a"), row(5, "new", "V", "a"), row(6, "new", None, "a"), row(7, "new", "V", "B")])
    found = {tuple(r) for r in sync.concept_id_successors(before, after).collect()}
    assert found == {
        (1, 4, "V", "a", "old", "kept"), (1, 5, "V", "a", "old", "new"),
        (2, None, "V", "b", "old", None), (3, None, None, "a", "old", None),
    }


def test_eras_join_exposures_across_gaps_of_thirty_days(spark):
    concept = concept_rows(spark, [(1, "i", "Drug", "V", "Ingredient", "S", "1"), (2, "p", "Drug", "V", "Product", "S", "2"), (3, "q", "Drug", "V", "Product", "S", "3")])
    pairs = [(1, 1), (1, 2), (2, 2), (3, 3)]
    ancestors = spark.createDataFrame(pairs, "ancestor_concept_id long, descendant_concept_id long")

    def day(n):
        return dt.date(2024, 1, 1) + dt.timedelta(n)

    # the second lies inside the first; the third starts 30 days after the first ends, the last 31 days after that
    rows = [(7, 1, 0, 20), (7, 2, 5, 8), (7, 2, 5, 8), (7, 2, 50, 50), (7, 1, 81, 82), (7, 3, 0, 9), (7, 0, 0, 9), (8, 2, 3, 3)]
    exposures = spark.createDataFrame(
        [(p, drug, day(a), day(b)) for p, drug, a, b in rows],
        "person_id long, drug_concept_id long, drug_exposure_start_date date, drug_exposure_end_date date",
    )
    assert sorted(map(tuple, drug_eras(exposures, concept, ancestors).collect())) == [
        (7, 1, day(0), day(50), 4, 29),
        (7, 1, day(81), day(82), 1, 0),
        (8, 1, day(3), day(3), 1, 0),
    ]


def test_eras_move_the_rows_of_a_person_only_once(spark, capsys):
    exposures = spark.createDataFrame(
        [(7, 1, DAY, DAY)], "person_id long, drug_concept_id long, drug_exposure_start_date date, drug_exposure_end_date date"
    )
    concept = concept_rows(spark, [(1, "i", "Drug", "V", "Ingredient", "S", "1")])
    drug_eras(exposures, concept, spark.createDataFrame([(1, 1)], "ancestor_concept_id long, descendant_concept_id long")).explain()
    assert capsys.readouterr().out.count("hashpartitioning(person_id") == 1


def test_shared_folder_has_to_be_named(monkeypatch):
    class Context:
        master = "spark://host:7077"

        def getCheckpointDir(self):
            return None

    class Session:
        sparkContext = Context()
        conf = {}

    monkeypatch.setenv(workspace.LOCAL_DIR_ENV, "/somewhere")
    with pytest.raises(RuntimeError):
        workspace.shared_dir(Session())
    monkeypatch.delenv(workspace.LOCAL_DIR_ENV)
    Context.master = "local[4]"
    with pytest.raises(RuntimeError):
        workspace.shared_dir(Session())


def test_sync_that_stops_on_a_conflict_leaves_no_folders(spark):
    root = os.path.join(workspace.shared_dir(spark).replace("file:", ""), "termsync")

    def folders():
        return {os.path.join(label, run) for label in os.listdir(root) for run in os.listdir(os.path.join(root, label))} if os.path.isdir(root) else set()

    known = concept_rows(spark, standard(spark) + [(2_000_000_000, "d", "Device", "CH_X", "c", None, "k")])
    torn = map_rows(spark, [("k", "CH_X", "d", 10), ("k", "CH_X", "d", 11)])
    before = folders()
    with pytest.raises(MergeConflictError):
        sync.publish_sync(
            spark, vocab_rows(spark, [("STD", "Std", "external")]), known, edge_rows(spark, []), torn, workspace.new_work_dir(spark, "sync")
        )
    assert folders() == before


def test_new_concepts_are_not_looked_up_among_old_ones(spark, capsys):
    spark.conf.set("spark.sql.maxMetadataStringLength", 2000)  # to see whole paths
    try:
        merged, _ = sync_concept_table(concept_rows(spark, standard(spark)), map_rows(spark, [("k", "CH_X", "d", 10)]))
        merged.explain()
    finally:
        spark.conf.unset("spark.sql.maxMetadataStringLength")
    # once for the rows and once for the sizes of their partitions
    assert capsys.readouterr().out.count("/dense_ids/") == 2


def test_copies_of_a_row_count_as_a_change(spark):
    vocabulary, concept = vocab_rows(spark, [("STD", "Std", "external")]), concept_rows(spark, standard(spark))
    once, twice = (edge_rows(spark, [(10, 11, "Maps to"), (None, 11, "Maps to")] * n) for n in (1, 2))
    after = SimpleNamespace(vocabulary=vocabulary, concept=concept, concept_relationship=twice)
    assert sync._changed((vocabulary, concept, once), after)
    assert not sync._changed((vocabulary, concept, twice), after)
