"""Which edges a sync removes and adds, on made-up concepts and edges."""

from __future__ import annotations

from collections import Counter

import pytest

from termsync import SyncConfig
from termsync.operators import relationships as R
from termsync.operators import skew
from tests.test_semantics import concept_rows, edge_rows, map_rows

OWNED, OWNED_TOO, LOOKALIKE, STANDARD, OTHER = 2_000_000_001, 2_000_000_002, 2_000_000_003, 10, 11
CONCEPTS = [(OWNED, "CH_MED"), (OWNED_TOO, "CH_MED"), (LOOKALIKE, "CHEMO"), (STANDARD, "STD"), (OTHER, None), (OTHER, "STD")]


def concepts(spark, rows=CONCEPTS):
    return concept_rows(spark, [(i, "n", "Drug", vocabulary, "c", None, f"code {i}") for i, vocabulary in rows])


def ends(edges):
    return Counter((r["concept_id_1"], r["concept_id_2"], r["relationship_id"]) for r in edges.collect())


EDGES = {
    "between standard concepts": (STANDARD, OTHER, "Is a"),
    "from an owned concept, made by hand": (OWNED, STANDARD, "Is a"),
    "to an owned concept": (STANDARD, OWNED_TOO, "Maps from"),
    "from a vocabulary that only looks owned": (LOOKALIKE, STANDARD, "Maps to"),
    "to a missing concept": (STANDARD, 999, "Is a"),
    "from a missing to an owned concept": (999, OWNED, "Is a"),
    "from nowhere": (None, STANDARD, "Is a"),
    "from nowhere to nowhere": (None, None, "Is a"),
    "from nowhere to an owned concept": (None, OWNED, "Is a"),
}


@pytest.mark.parametrize(
    ("purge", "kept"),
    [
        (R.purge_custom_relationships, ["between standard concepts", "to a missing concept", "from nowhere", "from nowhere to nowhere"]),
        (
            lambda edges, concept: R.purge_custom_relationships(edges, concept, SyncConfig(literal_prefix=True)),
            ["between standard concepts", "from a vocabulary that only looks owned", "to a missing concept", "from nowhere", "from nowhere to nowhere"],
        ),
        (
            R.purge_orphan_relationships,
            ["between standard concepts", "from an owned concept, made by hand", "to an owned concept", "from a vocabulary that only looks owned",
             "from nowhere", "from nowhere to nowhere", "from nowhere to an owned concept"],
        ),
        (R.purge_relationships, ["between standard concepts", "from nowhere", "from nowhere to nowhere"]),
    ],
    ids=["custom", "custom, literal prefix", "orphans", "both"],
)
def test_which_edges_stay(spark, purge, kept):
    edges = edge_rows(spark, [*EDGES.values(), EDGES["between standard concepts"]])
    expected = Counter({EDGES[name]: 1 for name in kept})
    expected[EDGES["between standard concepts"]] += 1
    assert ends(purge(edges, concepts(spark))) == expected


def test_rebuilt_edges_replace_those_of_owned_concepts(spark):
    source_map = map_rows(spark, [(f"code {OWNED}", "CH_MED", "d", STANDARD), (f"code {OWNED}", "CH_MED", "e", 999), (f"code {STANDARD}", "STD", "d", OTHER), ("code 5", "CH_MED", "d", STANDARD)])
    rebuilt = R.rebuild_relationships(edge_rows(spark, EDGES.values()), concepts(spark), source_map)
    pairs = [(OWNED, STANDARD), (OWNED, 999), (STANDARD, OTHER)]
    expected = Counter({EDGES[name]: 1 for name in ("between standard concepts", "from nowhere", "from nowhere to nowhere")})
    expected += Counter([(a, b, "Maps to") for a, b in pairs] + [(b, a, "Maps from") for a, b in pairs])
    assert ends(rebuilt) == expected


def test_both_ends_are_counted_on_the_edges_as_given(spark, monkeypatch):
    counted = []
    own_sides = skew.salted_sides
    monkeypatch.setattr(skew, "salted_sides", lambda big, lookup, keys, p, rows: counted.append(rows) or own_sides(big, lookup, keys, p, rows))
    edges = edge_rows(spark, EDGES.values())
    R.purge_relationships(edges, concepts(spark))
    assert len(counted) == 2 and all(rows is edges for rows in counted)
