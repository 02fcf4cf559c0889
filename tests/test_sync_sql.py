"""Sync steps against their expected-result SQL, and the whole sync under repartitioning."""

from __future__ import annotations

import pytest

from termsync.plans import sync as sync_jobs
from termsync.plans import sync_steps
from termsync.plans.sql import expected_sql
from tests.helpers import assert_same_bag, spark_rows, sql_rows

STEP_JOBS = [
    "next_concept_id",
    "assign_concept_ids",
    "resolve_targets",
    "maps_to_edges",
    "maps_from_edges",
]


@pytest.mark.parametrize("name", STEP_JOBS)
def test_step_matches_sql(spark, duck001, sf001, name):
    df = getattr(sync_steps, name)(spark, sf001)
    assert_same_bag(spark_rows(df), sql_rows(duck001, expected_sql(name)), name)


def test_sync_is_independent_of_partitioning(spark, sf0001):
    def run(partitions):
        spark.conf.set("spark.sql.shuffle.partitions", str(partitions))
        try:
            return {
                name: spark_rows(getattr(sync_jobs, name)(spark, sf0001))
                for name in ("sync_vocabulary", "sync_concept", "sync_concept_relationship")
            }
        finally:
            spark.conf.set("spark.sql.shuffle.partitions", "8")

    assert run(3) == run(11)
