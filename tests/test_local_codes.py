"""Local codes on made-up records: their mapping over time, typing errors, and shared ancestors."""

from __future__ import annotations

import datetime as dt
import random

from termsync.operators.ancestors import common_ancestors
from termsync.operators.local_codes import map_records_as_of_start, misspelled_codes
from termsync.schemas import DRUG_RECORDS, SOURCE_TO_CONCEPT_MAP
from tests.test_semantics import map_rows


def day(n):
    return dt.date(2024, 1, 1) + dt.timedelta(n)


def records(spark, rows):
    at = dt.datetime(2024, 1, 1)
    return spark.createDataFrame([(i, 1, None, code, vocabulary, "", day(start), 1, 1.0, "s", at, at) for i, (code, vocabulary, start) in enumerate(rows)], DRUG_RECORDS)


def test_records_keep_the_mapping_of_their_day(spark):
    spans = [("a", "V", 5, 0, 9), ("a", "V", 5, 0, 20), ("a", "V", 6, 10, 20), ("a", "V", 0, 20, 20), ("b", "V", None, 0, 9), ("c", None, 7, 0, 99)]
    source_map = spark.createDataFrame([(c, 0, v, "d", t, None, day(a), day(b), "D") for c, v, t, a, b in spans], SOURCE_TO_CONCEPT_MAP)
    rows = [("a", "V", 9), ("a", "V", 10), ("a", "V", 20), ("a", "V", 21), ("b", "V", 0), ("b", "V", 10), ("A", "V", 5), ("c", None, 5), (None, None, 5)]
    found = map_records_as_of_start(records(spark, rows), source_map).collect()
    assert sorted((r["record_id"], r["target_concept_id"] or 0, r["status"]) for r in found) == [
        (0, 5, "mapped"), (1, 5, "mapped"), (1, 6, "mapped"), (2, 0, "mapped"), (2, 5, "mapped"), (2, 6, "mapped"), (3, 0, "out of date"),
        (4, 0, "no target"), (5, 0, "out of date"), (6, 0, "unknown code"), (7, 0, "unknown code"), (8, 0, "unknown code"),
    ]


def edit_distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        before, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            before, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, before + (x != y))
    return row[-1]


def test_typing_errors_are_found_in_codes_of_any_length(spark):
    pick = random.Random(9)

    def misspell(code):
        for _ in range(pick.randint(0, 3)):
            at = pick.randint(0, len(code))
            code = code[:at] + pick.choice(["", "x", "é", "0"]) + code[at + pick.randint(0, 1) :]
        return code

    known = ["", "a", " B ", "é", *("".join(pick.choices("ab01", k=pick.choice([2, 5, 13, 15, 17, 18, 40]))) for _ in range(80))]
    used = [pick.choice([str.upper, str])(misspell(pick.choice(known))) for _ in range(300)] + ["b", "x" * 3000]
    found = misspelled_codes(records(spark, [(code, "V", 0) for code in used] + [("a", "W", 0), (None, "V", 0)]), map_rows(spark, [(code, "V", "d", 1) for code in known] + [("ab", "U", "d", 1)]))
    expected = set()
    for code in set(used) - set(known):
        distances = {other: edit_distance(code.strip(" ").lower(), other.strip(" ").lower()) for other in known if len(code) < 100}
        nearest = min(distances.values(), default=3)
        expected |= {("V", code, other, nearest, used.count(code)) for other, d in distances.items() if d == nearest <= 2}
    assert {tuple(r) for r in found.collect()} == expected
    assert {r[3] for r in expected} == {0, 1, 2}


def test_nearest_shared_ancestors(spark):
    levels = {(1, 1): 0, (2, 2): 0, (3, 3): 0, (4, 4): 0, (9, 9): 0, (10, 1): 1, (10, 2): 2, (11, 1): 2, (11, 2): 1, (12, 1): 3, (12, 2): 3, (12, 3): 1, (2, 3): 1}
    ancestors = spark.createDataFrame([(a, d, n, n) for (a, d), n in levels.items()], "ancestor_concept_id long, descendant_concept_id long, min_levels_of_separation int, max_levels_of_separation int")
    codes = {("tie", "V"): [1, 2, 2, 0, None], ("three", None): [1, 2, 3], ("itself", "V"): [2, 3], ("apart", "V"): [1, 4], ("missing", "V"): [1, 77], ("one", "V"): [1, 0], ("tie", None): [2, 1]}
    found = common_ancestors(map_rows(spark, [(code, v, "d", t) for (code, v), targets in codes.items() for t in targets]), ancestors)
    assert sorted(map(str, map(tuple, found.collect()))) == sorted(
        map(str, [("V", "tie", 10, 2, 2), ("V", "tie", 11, 2, 2), (None, "tie", 10, 2, 2), (None, "tie", 11, 2, 2), (None, "three", 12, 3, 3),
                  ("V", "itself", 2, 1, 2), ("V", "apart", None, None, 2), ("V", "missing", None, None, 2)])
    )


def test_lists_of_typing_errors_are_not_broadcast(spark, capsys):
    found = misspelled_codes(records(spark, [("abcd", "V", 0)]), map_rows(spark, [("abce", "V", "d", 1)]))
    found.explain()
    joins = [line for line in capsys.readouterr().out.splitlines() if "Join" in line and "variant" in line]
    assert len(joins) == 1 and "SortMergeJoin" in joins[0]
