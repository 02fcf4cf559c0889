"""Analyses of drug use on random made-up exposures, against plain Python."""

from __future__ import annotations

import datetime as dt
import random
from collections import Counter, defaultdict
from itertools import combinations, permutations

import pytest

from termsync.operators import drug_use
from termsync.operators.ancestors import ingredient_descendants
from termsync.schemas import DRUG_RECORDS
from tests.test_semantics import concept_rows, edge_rows

DAY_0 = dt.date(2024, 1, 1)
#: Drug 30 holds both ingredients 1 and 2; drug 40 has none.
INGREDIENTS = {1: {1}, 2: {2}, 3: {3}, 10: {1}, 20: {2}, 30: {1, 2}, 40: set()}


def day(n):
    return DAY_0 + dt.timedelta(n)


@pytest.fixture(scope="module")
def ingredients(spark):
    pairs = [(i, drug) for drug, own in INGREDIENTS.items() for i in own]
    return spark.createDataFrame(pairs, "ancestor_concept_id long, descendant_concept_id long")


@pytest.fixture(scope="module")
def exposures():
    """(record, person, site, drug, first day, last day); some are sent twice, some overlap."""
    pick = random.Random(3)
    rows = []
    for record in range(400):
        start = pick.randint(-40, 300)
        rows.append((record, pick.randint(1, 12), pick.choice("AaB"), pick.choice([0, *INGREDIENTS]), start, start + pick.choice([0, 5, 29, 150])))
    # a record can have two drugs
    return rows + rows[:20] + [(record, person, site, 20, a, b) for record, person, site, _, a, b in rows[:20]]


def eras(spark, rows):
    schema = "person_id long, drug_concept_id long, drug_era_start_date date, drug_era_end_date date"
    return spark.createDataFrame([(p, i, day(a), day(b)) for p, i, a, b in rows], schema)


def records(spark, rows):
    at = dt.datetime(2024, 1, 1)
    return spark.createDataFrame([(n, p, None, None, None, "", day(start), 1, 1.0, "s", at, at + dt.timedelta(loaded)) for n, p, start, loaded in rows], DRUG_RECORDS)


def test_ingredients_are_found_below_them_only(spark):
    def row(number, kind, standard="S"):
        return (number, "n", "Drug", "V", kind, standard, str(number))

    concept = concept_rows(spark, [row(1, "Ingredient"), row(2, "Ingredient"), row(3, "Ingredient", None), row(10, "Form"), row(11, "Product"), row(12, "Product", None), row(20, "Group")])
    links = [(10, 1), (11, 10), (11, 2), (12, 10), (11, 3), (1, 20), (10, 11)]
    found = ingredient_descendants(concept, edge_rows(spark, [(a, b, "Is a") for a, b in links] + [(20, 1, "Subsumes")]))
    assert sorted(map(tuple, found.collect())) == [(1, 1), (1, 10), (1, 11), (2, 2), (2, 10), (2, 11)]


def test_concurrent_use_counts_shared_days(spark, ingredients, exposures):
    days = defaultdict(set)
    for _, person, _, drug, first, last in exposures:
        for ingredient in INGREDIENTS.get(drug, ()):
            days[person, ingredient].update(range(first, last + 1))
    persons, shared = Counter(), Counter()
    for person in range(1, 13):
        for a, b in combinations((1, 2, 3), 2):
            n = len(days[person, a] & days[person, b])
            persons[a, b] += n > 0
            shared[a, b] += n
    schema = "person_id long, drug_concept_id long, drug_exposure_start_date date, drug_exposure_end_date date"
    frame = spark.createDataFrame([(p, drug, day(a), day(b)) for _, p, _, drug, a, b in exposures], schema)
    found = drug_use.concurrent_use(frame, ingredients).collect()
    assert sorted(map(tuple, found)) == sorted((*pair, persons[pair], n) for pair, n in shared.items() if n)


def test_totals_count_every_record_and_person_once(spark, ingredients, exposures):
    groups = defaultdict(set)
    for record, person, site, drug, first, _ in exposures:
        for ingredient in INGREDIENTS.get(drug, ()):
            for own in (site, None):
                for month in (day(first).strftime("%Y-%m"), None):
                    groups[own, month, ingredient].add((record, person))
                    groups[own, month, None].add((record, person))
    expected = {(*key, len(own), len({person for _, person in own})) for key, own in groups.items()}
    frame = spark.createDataFrame(
        [(r, p, site, drug, day(a)) for r, p, site, drug, a, _ in exposures], "record_id long, person_id long, site_id string, drug_concept_id long, start_date date"
    )
    found = [tuple(row) for row in drug_use.exposure_totals(frame, ingredients).collect()]
    assert len(found) == len(expected) and set(found) == expected


def test_new_users_have_a_year_of_earlier_records(spark):
    drug_eras = eras(spark, [(1, 7, 365, 400), (1, 7, 900, 910), (2, 7, 364, 400), (2, 7, 800, 810), (2, 8, 500, 500), (3, 7, 0, 5)])
    # the first version of record 4 would have made person 3 a new user
    seen = records(spark, [(1, 1, 0, 0), (2, 2, 0, 0), (3, 3, 0, 0), (4, 3, -900, 0), (4, 3, -10, 5)])
    found = drug_use.new_user_cohorts(drug_eras, seen).collect()
    assert sorted(map(tuple, found)) == [(7, 1, day(365), day(400)), (8, 2, day(500), day(500))]


def test_cohorts_move_the_eras_of_a_person_only_once(spark, capsys):
    seen = records(spark, [(1, 1, 0, 0), (2, 2, 0, 0), (2, 2, -900, -1), (3, None, 9, 0)])
    periods = drug_use.observation_periods(seen)
    assert {tuple(r) for r in periods.collect()} == {(1, day(0), day(0)), (2, day(0), day(0)), (None, day(9), day(9))}
    drug_eras = eras(spark, [(1, 7, 365, 400), (2, 7, 364, 400), (None, 7, 800, 810)])
    found = drug_use.new_user_cohorts(drug_eras, periods)
    assert [tuple(r) for r in found.collect()] == [(7, 1, day(365), day(400))]
    drug_use.new_user_cohorts(drug_eras, spark.createDataFrame([], periods.schema).hint("merge")).explain()
    plan = capsys.readouterr().out
    assert plan.count("Exchange hashpartitioning(person_id") == 2 and "SortMergeJoin" in plan  # the eras and the periods


def test_persistence_allows_for_data_that_end_early(spark):
    schema = "cohort_definition_id long, subject_id long, cohort_start_date date, cohort_end_date date"
    # the last record starts on day 100, so whoever ends after day 70 may go on
    ends = [(1, 0, 9), (2, 0, 9), (3, 0, 19), (4, 52, 71), (5, 41, 70), (6, 90, 90)]
    cohorts = spark.createDataFrame([(7, p, day(a), day(b)) for p, a, b in ends] + [(8, 1, day(99), day(100))], schema)
    found = drug_use.persistence_curves(cohorts, records(spark, [(1, 1, 100, 1), (1, 1, 500, 0), (2, 1, 3, 0)])).orderBy("days").collect()
    assert [tuple(r)[:4] for r in found] == [(7, 10, 5, 2), (7, 20, 3, 1), (7, 30, 1, 1)]
    assert [r["share_still_taking"] for r in found] == pytest.approx([0.6, 0.4, 0.0])


def test_frequent_sequences_equal_counting_all_orders(spark):
    pick = random.Random(5)
    starts = {p: {i: pick.randint(0, 6) + i for i in pick.sample(range(1, 7), pick.randint(1, 5))} for p in range(60)}
    expected = {}
    for length in range(2, 7):
        for order in permutations(range(1, 7), length):
            n = sum(all(a in own and b in own and own[a] < own[b] for a, b in zip(order, order[1:])) for own in starts.values())
            if n >= 5 and n >= 0.1 * len(starts):
                expected[order] = n
    rows = [(p, i, start, start + 1) for p, own in starts.items() for i, start in own.items()]
    rows += [(p, i, start + 50, start + 51) for p, i, start, _ in rows]  # later eras don't count
    found = drug_use.frequent_sequences(eras(spark, rows), least_persons=5, least_share=0.1).collect()
    assert {tuple(r["ingredients"]): r["n_persons"] for r in found} == expected
    assert max(map(len, expected)) > 2 and all(r["share_persons"] == r["n_persons"] / 60 for r in found)


def test_nothing_comes_of_no_exposures(spark, ingredients):
    none = eras(spark, [])
    assert drug_use.frequent_sequences(none).count() == 0
    assert drug_use.new_user_cohorts(none, records(spark, [])).count() == 0
