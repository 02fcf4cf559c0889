"""Edge cases of the sync on small made-up tables."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from termsync import SyncConfig
from termsync.operators import concepts as C
from termsync.operators import ids as I
from termsync.operators import relationships as R
from termsync.operators import vocabularies as V
from termsync.schemas import CONCEPT, CONCEPT_RELATIONSHIP, SOURCE_TO_CONCEPT_MAP, VOCABULARY

START, END = dt.date(1970, 1, 1), dt.date(2099, 12, 31)


def concept_rows(spark, rows):
    """rows: (id, name, domain, vocabulary, class, standard, code)"""
    return spark.createDataFrame([(*r, START, END, None) for r in rows], CONCEPT)


def map_rows(spark, rows):
    """rows: (code, vocabulary, description, target)"""
    return spark.createDataFrame(
        [(c, 0, v, d, t, None, START, END, None) for c, v, d, t in rows], SOURCE_TO_CONCEPT_MAP
    )


def edge_rows(spark, rows):
    return spark.createDataFrame([(a, b, r, START, END, None) for a, b, r in rows], CONCEPT_RELATIONSHIP)


def vocab_rows(spark, rows):
    return spark.createDataFrame([(*r, "2020-01-01", 0) for r in rows], VOCABULARY)


def standard(spark):
    return [(10, "Std A", "Drug", "STD", "Ingredient", "S", "A"), (11, "Std B", "Condition", "STD", "Disorder", "S", "B")]


@pytest.mark.parametrize(
    "max_id, expected", [(5, 2_000_000_000), (1_999_999_999, 2_000_000_000), (2_000_000_000, 2_000_000_001)]
)
def test_id_floor(spark, max_id, expected):
    concept = concept_rows(spark, [(max_id, "x", "D", "V", "C", None, "x"), (None, "n", "D", "V", "C", None, "n")])
    assert I.next_concept_id(concept).first()["next_id"] == expected


def test_empty_concept_gives_floor_and_no_inserts(spark):
    empty = spark.createDataFrame([], CONCEPT)
    assert I.next_concept_id(empty).first()["next_id"] == 2_000_000_000
    m = map_rows(spark, [("c1", "CH_X", "one", 10)])
    assert C.new_concepts(empty, m).count() == 0


def test_dense_ids_ignore_partitioning(spark):
    rows = [(f"c{i % 37}", f"CH_{i % 3}", None if i % 11 == 0 else f"d{i}", i % 5) for i in range(500)]
    m = map_rows(spark, rows).repartition(13)
    a = I.assign_dense_ids(m.select("source_code", "source_vocabulary_id", "source_code_description", "target_concept_id"), 100,
                           ["source_vocabulary_id", "source_code", "source_code_description", "target_concept_id"], num_partitions=3)
    b = I.assign_dense_ids(m.coalesce(1).select("source_code", "source_vocabulary_id", "source_code_description", "target_concept_id"), 100,
                           ["source_vocabulary_id", "source_code", "source_code_description", "target_concept_id"], num_partitions=7)
    ra, rb = sorted((tuple(r) for r in a.collect()), key=repr), sorted((tuple(r) for r in b.collect()), key=repr)
    assert ra == rb
    ids = [r[-1] for r in ra]
    assert sorted(ids) == list(range(100, 600))
    ordered = sorted(ra, key=lambda r: r[-1])
    keys = [(r[1], r[0], r[2] is None, r[2] or "", r[3]) for r in ordered]
    assert keys == sorted(keys)


def test_empty_map_removes_owned_rows(spark):
    concept = concept_rows(spark, standard(spark) + [(2_000_000_000, "own", "Drug", "CH_X", "Ingredient", None, "o")])
    m = map_rows(spark, [])
    vocab = vocab_rows(spark, [("CH_X", "CH_X", "CH generated"), ("STD", "Std", "external")])
    assert [r[0] for r in V.prune_vocabularies(vocab, m).collect()] == ["STD"]
    assert [r[0] for r in C.remaining_concepts(concept, m).collect()] == [10, 11]
    rel = edge_rows(spark, [(2_000_000_000, 10, "Maps to"), (10, 2_000_000_000, "Maps from"), (10, 11, "Is a")])
    assert [tuple(r)[:3] for r in R.purge_custom_relationships(rel, concept).collect()] == [(10, 11, "Is a")]


def test_two_targets_swap_domains(spark):
    concept = concept_rows(
        spark,
        standard(spark)
        + [
            (2_000_000_000, "d", "Drug", "CH_X", "Ingredient", None, "k"),
            (2_000_000_001, "d", "Condition", "CH_X", "Disorder", None, "k"),
        ],
    )
    m = map_rows(spark, [("k", "CH_X", "d", 10), ("k", "CH_X", "d", 11)])
    updates = {r["concept_id"]: r["domain_id"] for r in C.changed_concepts(concept, m).collect()}
    assert updates == {2_000_000_000: "Condition", 2_000_000_001: "Drug"}


def test_merge_conflict_raises(spark):
    concept = concept_rows(
        spark, standard(spark) + [(12, "Std C", "Device", "STD", "Device", "S", "C"),
                                  (2_000_000_000, "d", "Observation", "CH_X", "Other", None, "k")]
    )
    m = map_rows(spark, [("k", "CH_X", "d", 10), ("k", "CH_X", "d", 11)])
    assert C.merge_conflicts(C.concept_changeset(concept, m)).collect()[0]["n_changes"] == 2
    with pytest.raises(C.MergeConflictError):
        C.sync_concept_table(concept, m)


def test_null_id_keeps_orphans_and_null_end_survives(spark):
    with_null = concept_rows(spark, standard(spark) + [(None, "n", "D", "STD", "C", None, "n")])
    rel = edge_rows(spark, [(10, 999, "Is a"), (None, 10, "Is a")])
    assert R.purge_orphan_relationships(rel, with_null).count() == 2
    clean = concept_rows(spark, standard(spark))
    kept = [tuple(r)[:2] for r in R.purge_orphan_relationships(rel, clean).collect()]
    assert kept == [(None, 10)]
    empty = spark.createDataFrame([], CONCEPT)
    assert R.purge_orphan_relationships(rel, empty).count() == 0


def test_null_vocabulary_is_registered_every_run(spark):
    vocab = vocab_rows(spark, [(None, None, "CH generated")])
    m = map_rows(spark, [("c", None, "d", 10), ("c2", "CH_A", "d", 10)])
    once = V.sync_vocabulary_table(vocab, m, SyncConfig(run_date="2024-09-27"))
    ids = sorted((r[0] is None, r[0] or "") for r in once.collect())
    # no registry id is used by the map, so the old NULL row is pruned (NULL NOT IN {})
    assert ids == [(False, "CH_A"), (True, "")]
    twice = V.sync_vocabulary_table(once, m, SyncConfig(run_date="2024-09-27"))
    assert twice.where(F.col("vocabulary_id").isNull()).count() == 2
    thrice = V.sync_vocabulary_table(twice, m, SyncConfig(run_date="2024-09-27"))
    assert thrice.where(F.col("vocabulary_id").isNull()).count() == 3


def test_wildcard_prefix_and_literal_option(spark):
    concept = concept_rows(spark, standard(spark) + [(2_000_000_000, "r", "Drug", "CHEMO", "Regimen", None, "r")])
    m = map_rows(spark, [])
    assert [r[0] for r in C.stale_concepts(concept, m).collect()] == [2_000_000_000]
    assert C.stale_concepts(concept, m, SyncConfig(literal_prefix=True)).count() == 0


def test_description_change_gets_new_id_and_null_key_churns(spark):
    concept = concept_rows(spark, standard(spark) + [(2_000_000_000, "old", "Drug", "CH_X", "Ingredient", None, "k"),
                                                     (2_000_000_001, None, "Drug", "CH_X", "Ingredient", None, "n")])
    m = map_rows(spark, [("k", "CH_X", "new", 10), ("n", "CH_X", None, 10)])
    merged, parts = C.sync_concept_table(concept, m)
    rows = {(r["concept_code"], r["concept_name"]): r["concept_id"] for r in merged.collect() if r["vocabulary_id"] == "CH_X"}
    assert rows == {("k", "new"): 2_000_000_002, ("n", None): 2_000_000_003}
    safe = SyncConfig(null_safe=True)
    merged_safe, _ = C.sync_concept_table(concept, m, safe)
    kept = {r["concept_id"] for r in merged_safe.collect()}
    assert 2_000_000_001 in kept


def test_chained_target_waits_for_next_run(spark):
    concept = concept_rows(spark, standard(spark))
    m = map_rows(spark, [("a", "CH_X", "first", 10), ("b", "CH_X", "second", 2_000_000_000)])
    merged, _ = C.sync_concept_table(concept, m)
    assert sorted(r["concept_code"] for r in merged.where(F.col("vocabulary_id") == "CH_X").collect()) == ["a"]
    merged2, _ = C.sync_concept_table(merged, m)
    assert sorted(r["concept_code"] for r in merged2.where(F.col("vocabulary_id") == "CH_X").collect()) == ["a", "b"]


def test_reverse_label_option_and_both_directions(spark):
    concept = concept_rows(spark, standard(spark) + [(2_000_000_000, "d", "Drug", "CH_X", "Ingredient", None, "k")])
    m = map_rows(spark, [("k", "CH_X", "d", 10), ("k", "CH_X", "d", 10)])
    edges = sorted(tuple(r)[:3] for r in R.mapping_edges(concept, m, SyncConfig(reverse_label="Mapped from")).collect())
    assert edges == [(10, 2_000_000_000, "Mapped from")] * 2 + [(2_000_000_000, 10, "Maps to")] * 2


def test_clean_map_settles_after_one_run(spark):
    concept = concept_rows(spark, standard(spark))
    vocab = vocab_rows(spark, [("STD", "Std", "external")])
    rel = edge_rows(spark, [(10, 11, "Is a")])
    m = map_rows(spark, [("a", "CH_X", "first", 10), ("b", "CH_Y", "second", 11)])
    cfg = SyncConfig(run_date="2024-09-27")

    def run(v, c, r):
        c2, _ = C.sync_concept_table(c, m, cfg)
        c2 = c2.checkpoint(eager=True)
        return V.sync_vocabulary_table(v, m, cfg), c2, R.rebuild_relationships(r, c2, m, cfg)

    once = run(vocab, concept, rel)
    twice = run(*once)
    for a, b in zip(once, twice):
        assert sorted(map(tuple, a.collect()), key=repr) == sorted(map(tuple, b.collect()), key=repr)


def test_publish_removes_its_intermediate_tables(spark):
    import os

    from termsync.plans.sync import publish_sync
    from termsync.sources.snapshots import latest_snapshot, snapshot_tables
    from termsync.sources.workspace import new_work_dir, shared_dir

    concept = concept_rows(spark, standard(spark))
    vocab = vocab_rows(spark, [("STD", "Std", "external")])
    rel = edge_rows(spark, [(10, 11, "Is a")])
    m = map_rows(spark, [("a", "CH_X", "first", 10)])
    scratch = os.path.join(shared_dir(spark).replace("file:", ""), "termsync")

    def intermediates():
        names = ("sync_remaining_concepts", "sync_resolved_map", "sync_updates", "dense_ids", "key_counts")
        return sum(len(os.listdir(os.path.join(scratch, n))) for n in names if os.path.isdir(os.path.join(scratch, n)))

    before = intermediates()
    out_root = new_work_dir(spark, "publish_test")
    outcome = publish_sync(spark, vocab, concept, rel, m, out_root, SyncConfig(run_date="2024-09-27"))
    assert intermediates() == before
    assert latest_snapshot(spark, out_root) == outcome.folder
    published = snapshot_tables(spark, outcome.folder)
    assert sorted(r["concept_code"] for r in published.concept.collect()) == ["A", "B", "a"]


def test_existing_vocabulary_version_is_not_refreshed(spark):
    vocab = vocab_rows(spark, [("CH_X", "CH_X", "CH generated")])
    m = map_rows(spark, [("a", "CH_X", "d", 10)])
    out = V.sync_vocabulary_table(vocab, m, SyncConfig(run_date="2024-09-27")).collect()
    assert [(r["vocabulary_id"], r["vocabulary_version"]) for r in out] == [("CH_X", "2020-01-01")]


def test_null_stored_domain_is_never_updated(spark):
    concept = concept_rows(spark, standard(spark) + [(2_000_000_000, "d", None, "CH_X", "Ingredient", None, "k")])
    m = map_rows(spark, [("k", "CH_X", "d", 10)])
    assert C.changed_concepts(concept, m).count() == 0
    assert C.changed_concepts(concept, m, SyncConfig(null_safe=True)).count() == 1


def test_unknown_targets_skip_new_codes_and_dangle_for_known_ones(spark):
    concept = concept_rows(spark, standard(spark) + [(2_000_000_000, "known", "Drug", "CH_X", "Ingredient", None, "k")])
    m = map_rows(spark, [("k", "CH_X", "known", 999), ("n", "CH_X", "new", 999)])
    merged, _ = C.sync_concept_table(concept, m)
    codes = sorted(r["concept_code"] for r in merged.where(F.col("vocabulary_id") == "CH_X").collect())
    assert codes == ["k"]
    rel = edge_rows(spark, [])
    edges = sorted(tuple(r)[:3] for r in R.rebuild_relationships(rel, merged, m).collect())
    assert edges == [(999, 2_000_000_000, "Maps from"), (2_000_000_000, 999, "Maps to")]


def test_unprefixed_vocabulary_is_never_purged_and_edges_pile_up(spark):
    concept = concept_rows(spark, standard(spark))
    m = map_rows(spark, [("r", "LOCAL_RAD", "scan", 10)])
    rel = edge_rows(spark, [])
    cfg = SyncConfig(run_date="2024-09-27")
    c1, _ = C.sync_concept_table(concept, m, cfg)
    r1 = R.rebuild_relationships(rel, c1, m, cfg).checkpoint(eager=True)
    c2, _ = C.sync_concept_table(c1, m, cfg)
    r2 = R.rebuild_relationships(r1, c2, m, cfg)
    assert c2.where(F.col("vocabulary_id") == "LOCAL_RAD").count() == 1
    assert r1.count() == 2 and r2.count() == 4
