"""Salted lookup joins equal plain joins, also with a key held by a third of the rows
and with many NULL keys (made-up rows)."""

from __future__ import annotations

from collections import Counter

import pytest

from pyspark.sql import functions as F

from termsync.operators.skew import salted_lookup_join, salted_sides


def _bag(df):
    return Counter(tuple(r) for r in df.collect())


@pytest.mark.parametrize("how", ["left", "inner"])
def test_salted_join_equals_plain_join(spark, how):
    rows = [(i, "hot" if i % 3 == 0 else (None if i % 7 == 0 else f"k{i % 50}")) for i in range(3000)]
    big = spark.createDataFrame(rows, "rid bigint, k string")
    lookup = spark.createDataFrame(
        [("hot", 1), ("hot", 2), ("k1", 3), ("k2", 4), ("k3", 5), ("absent", 6)], "k string, v bigint"
    )
    got = salted_lookup_join(big, lookup, ["k"], how, partitions=8)
    want = big.join(lookup, ["k"], how).select("rid", "k", "v")
    assert _bag(got) == _bag(want)


def test_hot_and_null_keys_spread_over_salts(spark):
    rows = [(i, "hot" if i % 3 == 0 else (None if i % 3 == 1 else f"k{i}")) for i in range(3000)]
    big = spark.createDataFrame(rows, "rid bigint, k string")
    lookup = spark.createDataFrame([("hot", 1), ("k2", 2)], "k string, v bigint")
    left, right = salted_sides(big, lookup, ["k"], partitions=8)
    per_key = {
        r["k"]: r["n"] for r in left.groupBy("k").agg(F.count_distinct("_salt").alias("n")).collect() if r["k"] in ("hot", None)
    }
    assert per_key["hot"] >= 2 and per_key[None] >= 4
    replicas = {r["k"]: r["n"] for r in right.groupBy("k").agg(F.count("*").alias("n")).collect()}
    # the hot key holds half of the 2000 rows with a key: ceil(0.5 * 8) = 4 salts
    assert replicas["hot"] == 4 and replicas["k2"] == 1


def test_salted_join_on_two_keys_with_nulls(spark):
    # made-up rows: a hot (code, vocabulary) pair, NULL vocabularies and NULL codes
    rows = [(i, "c1" if i % 2 else f"c{i % 9}", None if i % 5 == 0 else "V") for i in range(2000)]
    rows += [(5000, None, "V"), (5001, None, None)]
    big = spark.createDataFrame(rows, "rid bigint, code string, vocab string")
    lookup = spark.createDataFrame([("c1", "V", 1), ("c1", "V", 2), ("c2", "V", 3), ("c1", None, 4)], "code string, vocab string, t bigint")
    got = salted_lookup_join(big, lookup, ["code", "vocab"], "left", partitions=8)
    want = big.join(lookup, ["code", "vocab"], "left").select("rid", "code", "vocab", "t")
    assert _bag(got) == _bag(want)
