"""Contributed-mapping jobs against their expected-result SQL at sf0.01."""

from __future__ import annotations

import pytest

from termsync.operators.submissions import validate_mappings
from termsync.plans import submissions
from termsync.plans.sql import expected_sql

JOBS = [
    "validate_mappings",
    "accept_mapping_submissions",
    "conflicting_submissions",
    "submission_vs_map_diff",
    "submission_contributor_stats",
    "upsert_submissions_into_map",
]


def test_approx_distinct_codes_per_vocabulary(spark, duck001, sf001):
    got = {r[0]: r[1] for r in submissions.approx_distinct_codes_per_vocabulary(spark, sf001).collect()}
    exact = duck001.execute(
        """
        WITH p AS (
          SELECT source_vocabulary_id, source_code AS code FROM source_to_concept_map
          UNION ALL
          SELECT source_vocabulary_id, regexp_replace(source_value, '^\\s+|\\s+$', '', 'g') FROM mapping_submissions)
        SELECT source_vocabulary_id, count(DISTINCT code) FROM p WHERE code IS NOT NULL AND code <> '' GROUP BY 1
        """
    ).fetchall()
    assert len(got) == len(exact)
    for vocab, n in exact:
        if n <= 100:
            assert got[vocab] == n
        else:
            assert abs(got[vocab] - n) <= 0.05 * n


def test_standard_concepts_are_not_sent_through_the_driver(spark):
    sent = spark.createDataFrame([(1, "a", 7), (2, "b", 8), (3, " ", 7)], "submission_id long, source_value string, target_concept_id long")
    concept = spark.createDataFrame([(7, "S"), (8, None)], "concept_id long, standard_concept string")
    found = validate_mappings(sent, concept)
    assert "SortMergeJoin" in found._jdf.queryExecution().executedPlan().toString()
    assert sorted((r["submission_id"], r["status"]) for r in found.collect()) == [(1, "valid"), (2, "not_standard"), (3, "missing_source")]
