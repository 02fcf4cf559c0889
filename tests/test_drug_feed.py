"""Drug-feed jobs against expected-result SQL, and approximate jobs against exact answers."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from termsync.plans import drug_feed
from termsync.plans.sql import expected_sql

EXACT_JOBS = [
    "normalize_ndc",
    "match_ndc",
    "map_drug_records",
    "ndc_layout_profile",
    "ndc_match_rate_by_month",
    "unmatched_ndc_top_codes",
    "drug_records_dedup",
    "latest_drug_record_versions",
    "late_drug_records",
    "daily_drug_concept_counts",
    "drug_concept_person_counts",
    "site_match_rate",
    "map_drug_records_to_standard",
    "map_local_codes",
    "unmapped_local_code_frequency",
    "map_records_as_of_start",
    "misspelled_code_matches",
    "site_match_rate_shifts",
]


def test_sample_unmatched_for_review(spark, duck001, sf001):
    sample = drug_feed.sample_unmatched_for_review(spark, sf001, seed=7)
    rows = sample.collect()
    # Exact check of counts per site and of the values of the chosen records.
    mapped = drug_feed.mapped_drug_records(spark, sf001)
    from termsync.operators.records import current_records

    cur = current_records(mapped.drop("ndc_542", "ndc_key", "drug_concept_id").join(
        mapped.groupBy("record_id", "loaded_at").agg(F.max(F.col("drug_concept_id").isNotNull()).alias("hit")),
        ["record_id", "loaded_at"],
    ))
    unmatched = cur.where(~F.col("hit"))
    per_site = {r["site_id"]: r["n"] for r in unmatched.groupBy("site_id").agg(F.count("*").alias("n")).collect()}
    got = {}
    for r in rows:
        got[r["site_id"]] = got.get(r["site_id"], 0) + 1
    assert got == {s: min(20, n) for s, n in per_site.items()}
    ids = [r["record_id"] for r in rows]
    assert len(ids) == len(set(ids))
    truth = {r["record_id"]: (r["site_id"], r["drug_source_value"], r["ndc_layout"]) for r in unmatched.collect()}
    for r in rows:
        assert truth[r["record_id"]] == (r["site_id"], r["drug_source_value"], r["ndc_layout"])
    again = drug_feed.sample_unmatched_for_review(spark, sf001, seed=7)
    assert sorted(ids) == sorted(r["record_id"] for r in again.collect())
