"""Exact duplicates against grouping in plain Python.  All texts are made up for the tests."""

from __future__ import annotations

import hashlib
from collections import defaultdict

import pytest

from termsync.llm import exact_duplicates

#: Columns that clash with names the operator uses itself.
SCHEMA = "doc_id long, text string, doc string, id long, word long, keep_id string"
FOLD = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def find(spark, rows, **options):
    docs = spark.createDataFrame([(i, t, "x", 1, 2, "y") for i, t in rows], SCHEMA)
    return exact_duplicates.exact_duplicates(docs, **options).collect()


@pytest.mark.parametrize("most_words", [1 << 22, 1])
def test_equal_texts_are_found_whatever_the_size_of_the_filter(spark, most_words):
    rows = [(i, f"text {i}") for i in range(300)] + [(i, "Common TEXT") for i in range(300, 500)]
    rows += [(500, "É a"), (501, "é a"), (502, "É A"), (503, None), (504, ""), (505, " "), (506, "long " * 50_000), (507, "LONG " * 50_000)]
    groups = defaultdict(list)
    for i, text in rows:
        groups[(text or "").translate(FOLD)].append(i)
    expected = {i: (max(own), len(own), i == max(own), hashlib.sha256(t.encode()).hexdigest()) for t, own in groups.items() for i in own}
    found = find(spark, rows, most_words=most_words)
    assert len(found) == len(rows)
    assert {r["doc"]["doc_id"]: (r["keep_id"], r["group_size"], r["kept"], r["text_sha256"]) for r in found} == expected


def test_repeated_and_missing_ids(spark):
    found = find(spark, [(1, "a"), (1, "a"), (1, "b"), (None, "a"), (None, "c")])
    assert sorted((r["doc"]["text"], r["doc"]["doc_id"] or 0, r["keep_id"], r["group_size"], r["kept"]) for r in found) == [
        ("a", 0, 1, 3, False), ("a", 1, 1, 3, True), ("a", 1, 1, 3, True), ("b", 1, 1, 1, True), ("c", 0, None, 1, True),
    ]


def test_empty_table(spark):
    assert find(spark, []) == []
