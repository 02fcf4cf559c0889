"""Map, vocabulary and relationship checks against their expected-result SQL at sf0.01."""

from __future__ import annotations

import pytest

from termsync.plans import map_quality, vocabulary_quality
from termsync.plans.sql import expected_sql
from tests.helpers import assert_same_bag, spark_rows, sql_rows

MAP_JOBS = [
    "load_source_to_concept_map",
    "current_map_rows",
    "map_coverage_by_vocabulary",
    "unmapped_source_codes",
    "dangling_map_targets",
    "nonstandard_map_targets",
    "repeated_natural_keys",
    "one_to_many_source_codes",
    "wildcard_prefix_victims",
    "null_key_churn",
    "description_drift",
    "target_fan_in",
]
VOCABULARY_JOBS = [
    "duplicate_vocabulary_ids",
    "duplicate_concept_ids",
    "missing_reverse_edges",
    "repeated_relationships",
    "orphan_relationships",
    "custom_id_range_usage",
    "custom_concept_mapping_view",
    "ndc_concept_code_check",
    "concept_domain_profile",
]


@pytest.mark.parametrize("name", MAP_JOBS)
def test_map_job_matches_sql(spark, duck001, sf001, name):
    df = getattr(map_quality, name)(spark, sf001)
    assert_same_bag(spark_rows(df), sql_rows(duck001, expected_sql(name)), name)


@pytest.mark.parametrize("name", VOCABULARY_JOBS)
def test_vocabulary_job_matches_sql(spark, duck001, sf001, name):
    df = getattr(vocabulary_quality, name)(spark, sf001)
    assert_same_bag(spark_rows(df), sql_rows(duck001, expected_sql(name)), name)
