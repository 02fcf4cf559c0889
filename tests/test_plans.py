"""Physical plans of the batch jobs: no nested-loop or Cartesian joins, no Python
evaluation, and scans that read only the needed columns."""

from __future__ import annotations

import contextlib
import io

import pytest

from termsync.plans import drug_feed, hierarchy, map_quality, submissions, suggestions, sync_steps, vocabulary_quality

FORBIDDEN = ["BroadcastNestedLoopJoin", "CartesianProduct", "BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas"]

JOBS = [
    (sync_steps, name)
    for name in [
        "next_concept_id",
        "prune_vocabularies",
        "register_vocabularies",
        "stale_concepts",
        "delete_concepts",
        "resolve_targets",
        "changed_concepts",
        "purge_custom_relationships",
        "purge_orphan_relationships",
        "maps_to_edges",
        "maps_from_edges",
        "rebuild_relationships",
    ]
] + [
    (drug_feed, name)
    for name in [
        "normalize_ndc",
        "match_ndc",
        "mapped_drug_records",
        "ndc_layout_profile",
        "ndc_match_rate_by_month",
        "unmatched_ndc_top_codes",
        "drug_records_dedup",
        "late_drug_records",
        "daily_drug_concept_counts",
        "drug_concept_person_counts",
        "site_match_rate",
        "sample_unmatched_for_review",
        "map_drug_records_to_standard",
        "map_local_codes",
        "unmapped_local_code_frequency",
        "approx_distinct_persons_per_concept",
        "approx_top_ndc_codes",
        "approx_days_supply_quantiles",
    ]
] + [
    (map_quality, name)
    for name in [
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
] + [
    (vocabulary_quality, name)
    for name in [
        "duplicate_vocabulary_ids",
        "duplicate_concept_ids",
        "missing_reverse_edges",
        "repeated_relationships",
        "orphan_relationships",
        "custom_id_range_usage",
        "ndc_concept_code_check",
        "concept_domain_profile",
    ]
] + [
    (submissions, name)
    for name in [
        "validate_mappings",
        "conflicting_submissions",
        "submission_vs_map_diff",
        "submission_contributor_stats",
        "approx_distinct_codes_per_vocabulary",
    ]
] + [(suggestions, "suggest_target_concepts"), (hierarchy, "resolve_maps_to_chains")]


def plan_text(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


@pytest.mark.parametrize("module, name", JOBS, ids=[n for _, n in JOBS])
def test_no_nested_loops_or_python(spark, sf001, module, name):
    text = plan_text(getattr(module, name)(spark, sf001))
    for op in FORBIDDEN:
        assert op not in text, f"{name}: {op}"


def test_drug_scan_reads_only_needed_columns(spark, sf001):
    text = plan_text(drug_feed.site_match_rate(spark, sf001))
    scans = [line for line in text.splitlines() if line.startswith("ReadSchema") and "drug_source_value" in line]
    assert scans and all("quantity" not in s and "person_id" not in s for s in scans)


def test_prefix_filter_reaches_the_scan(spark, sf001):
    text = plan_text(sync_steps.stale_concepts(spark, sf001))
    pushed = [line for line in text.splitlines() if line.startswith("PushedFilters") and "StringStartsWith(vocabulary_id,CH)" in line]
    assert pushed
