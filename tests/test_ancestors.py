"""The ancestor table and the drug roll-up against small graphs and plain Python."""

from __future__ import annotations

from collections import defaultdict

from termsync.operators.ancestors import concept_ancestor_table
from termsync.plans import hierarchy
from termsync.plans.drug_feed import latest_drug_record_versions, map_drug_records_to_standard

CONCEPT = "concept_id long, standard_concept string, invalid_reason string"
EDGE = "concept_id_1 long, concept_id_2 long, relationship_id string, invalid_reason string"


def test_least_and_greatest_levels(spark):
    concept = spark.createDataFrame(
        [(i, "S", None) for i in (1, 2, 3, 4, 10, 11, 12, 20)] + [(5, "S", "D"), (6, None, None)], CONCEPT
    )
    links = [(1, 2), (2, 3), (1, 3), (1, 3), (3, 4), (1, 5), (5, 4), (6, 4), (10, 11), (11, 12), (12, 11), (12, 4), (20, 20), (None, 4)]
    edges = [(a, b, "Is a", None) for a, b in links] + [(4, 20, "Subsumes", None), (4, 20, "Is a", "D")]
    found = concept_ancestor_table(concept, spark.createDataFrame(edges, EDGE))
    assert sorted(tuple(r) for r in found.where("ancestor_concept_id <> descendant_concept_id").collect()) == sorted(
        [(2, 1, 1, 1), (3, 2, 1, 1), (3, 1, 1, 2), (4, 3, 1, 1), (4, 2, 2, 2), (4, 1, 2, 3)]
        + [(11, 10, 1, None), (12, 10, 2, None), (4, 10, 3, None), (12, 11, 1, None), (11, 12, 1, None), (4, 11, 2, None), (4, 12, 1, None)]
    )
    itself = {tuple(r)[1:] for r in found.where("ancestor_concept_id = descendant_concept_id").collect()}
    assert itself == {(i, 0, 0) for i in (1, 2, 3, 4, 10)} | {(i, 0, None) for i in (11, 12, 20)}


def test_no_links(spark):
    concept = spark.createDataFrame([(1, "S", None)], CONCEPT)
    found = concept_ancestor_table(concept, spark.createDataFrame([], EDGE))
    assert [tuple(r) for r in found.collect()] == [(1, 1, 0, 0)]


def test_rollup_counts_records_and_drugs_once(spark, sf0001):
    above = defaultdict(set)
    for r in hierarchy.concept_ancestor_table(spark, sf0001).collect():
        above[r.descendant_concept_id].add(r.ancestor_concept_id)
    drugs = defaultdict(set)
    for r in map_drug_records_to_standard(spark, sf0001).select("record_id", "drug_concept_id", "standard_concept_id").collect():
        drugs[r.record_id].add(r.standard_concept_id)
    current = latest_drug_record_versions(spark, sf0001).select("record_id", "person_id", "start_date", "drug_source_value").collect()
    expected = defaultdict(lambda: (set(), set()))
    for r in current:
        for drug in drugs[r.record_id] - {0}:
            for ancestor in above[drug]:
                seen = expected[r.person_id, r.start_date.strftime("%Y-%m"), ancestor]
                seen[0].add(r.record_id)
                seen[1].add(drug)
    found = {tuple(r)[:3]: tuple(r)[3:] for r in hierarchy.drug_exposure_rollup(spark, sf0001).collect()}
    assert found and found == {key: (len(a), len(b)) for key, (a, b) in expected.items()}
