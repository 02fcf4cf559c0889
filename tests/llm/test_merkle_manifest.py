"""The manifest against a tree hashed level by level in plain Python."""

from __future__ import annotations

import hashlib

import pytest
from pyspark.sql import functions as F

from termsync.llm.merkle_manifest import fold_proof, leaf_hash, merkle_manifest

#: Columns that clash with names the operator uses itself.
SCHEMA = "doc_id long, lang string, text string, row long, tree long, place long, size string"


def joined(nodes):
    return hashlib.sha256("".join(nodes).encode()).hexdigest()


def root_and_paths(nodes):
    """The last hash of a tree, and the siblings of every leaf on each level."""
    paths = [[] for _ in nodes]
    below = [[i] for i in range(len(nodes))]
    while len(nodes) > 1:
        runs = [range(i, min(i + 8, len(nodes))) for i in range(0, len(nodes), 8)]
        for run in runs:
            for j in run:
                for leaf in below[j]:
                    paths[leaf].append(("".join(nodes[i] for i in run if i < j), "".join(nodes[i] for i in run if i > j)))
        below = [[leaf for j in run for leaf in below[j]] for run in runs]
        nodes = [joined(nodes[j] for j in run) for run in runs]
    return nodes[0], paths


def manifest(spark, rows, **options):
    frame = spark.createDataFrame([(*row, 1, 2, 3, "x") for row in rows], SCHEMA)
    return merkle_manifest(frame, leaf_hash(F.col("doc_id"), F.col("text")), "lang", "doc_id", **options)


@pytest.mark.parametrize("levels_in_block", [1, 4])
def test_manifest_equals_a_tree_hashed_level_by_level(spark, levels_in_block):
    sizes = {"a": 700, "b": 65, "é": 9, "Z": 8, "": 1, None: 3}
    rows = [(i, lang, f"Text é {i}") for lang, n in sizes.items() for i in range(n)]
    rows += [(5, "a", "a second row with this id"), (5, "a", None), (None, "a", "no id")]
    rows += [(1, f"l{i}", "one row each") for i in range(20)]
    found = manifest(spark, rows, levels_in_block=levels_in_block)
    found = found.withColumn("folded", fold_proof(F.col("leaf"), F.col("proof"))).collect()

    def part(value):
        return "-" if value is None else f"{len(str(value).encode())}:{value}"

    trees = {}
    for i, lang, text in rows:
        trees.setdefault(lang, []).append((-1 if i is None else i, joined([part(i), part(text)])))
    order = sorted(trees, key=lambda lang: (lang is not None, (lang or "").encode()))
    built = {lang: root_and_paths([leaf for _, leaf in sorted(trees[lang])]) for lang in order}
    root, upper = root_and_paths([built[lang][0] for lang in order])
    expected = []
    for lang, above in zip(order, upper):
        subroot, paths = built[lang]
        expected += [(lang or "", leaf, subroot, path + above) for (_, leaf), path in zip(sorted(trees[lang]), paths)]
    assert sorted((r["row"]["lang"] or "", r["leaf"], r["subroot"], [tuple(s) for s in r["proof"]]) for r in found) == sorted(expected)
    assert {r["root"] for r in found} == {r["folded"] for r in found} == {root}


def test_a_changed_row_does_not_lead_to_the_root(spark):
    changed = leaf_hash(F.col("row.doc_id"), F.upper("row.text"))
    found = manifest(spark, [(1, "a", "x"), (2, "a", "Y"), (3, "b", None)]).select("row.doc_id", (fold_proof(changed, F.col("proof")) == F.col("root")).alias("same"))
    assert {r["doc_id"]: r["same"] for r in found.collect()} == {1: False, 2: True, 3: True}


def test_one_row_and_none(spark):
    (only,) = manifest(spark, [(1, None, "x")]).collect()
    assert only["leaf"] == only["subroot"] == only["root"] and only["proof"] == []
    assert manifest(spark, []).count() == 0
