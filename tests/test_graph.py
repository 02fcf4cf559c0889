"""Graph jobs against a brute-force breadth-first search over the collected edges."""

from __future__ import annotations

from collections import defaultdict, deque

from pyspark.sql import functions as F

from termsync.operators import graph as G
from termsync.plans import hierarchy
from termsync.sources.tables import Tables


def _bfs_all(adj):
    out = {}
    for start in list(adj):
        dist = {}
        queue = deque((n, 1) for n in adj[start])
        while queue:
            node, d = queue.popleft()
            if node in dist:
                continue
            dist[node] = d
            for nxt in adj.get(node, ()):
                if nxt not in dist:
                    queue.append((nxt, d + 1))
        for node, d in dist.items():
            out[(start, node)] = d
    return out


def test_is_a_ancestors(spark, sf001):
    rel = Tables(spark, sf001).concept_relationship
    edges = rel.where((F.col("relationship_id") == "Is a") & F.col("invalid_reason").isNull()).select(
        "concept_id_1", "concept_id_2"
    ).collect()
    adj = defaultdict(set)
    for a, b in edges:
        if a is not None and b is not None:
            adj[a].add(b)
    expected = _bfs_all(adj)
    got = {(r[0], r[1]): r[2] for r in hierarchy.is_a_ancestors(spark, sf001).collect()}
    assert got == expected


def test_resolve_maps_to_chains(spark, sf001):
    rel = Tables(spark, sf001).concept_relationship
    edges = rel.where(F.col("relationship_id") == "Maps to").select("concept_id_1", "concept_id_2").collect()
    adj = defaultdict(set)
    for a, b in edges:
        if a is not None and b is not None and a != b:
            adj[a].add(b)
    reach = _bfs_all(adj)
    expected = {(s, t): d for (s, t), d in reach.items() if t not in adj}
    got = {(r[0], r[1]): r[2] for r in hierarchy.resolve_maps_to_chains(spark, sf001).collect()}
    assert got == expected


def test_chains_with_cycle_and_long_path(spark):
    # Made-up edges: a chain 1->2->3->4, a cycle 5<->6, and 7 into the cycle.
    rows = [(1, 2), (2, 3), (3, 4), (5, 6), (6, 5), (7, 5), (8, 8)]
    rel = spark.createDataFrame(
        [(a, b, "Maps to", None, None, None) for a, b in rows],
        "concept_id_1 bigint, concept_id_2 bigint, relationship_id string, valid_start_date date, "
        "valid_end_date date, invalid_reason string",
    )
    got = sorted(tuple(r) for r in G.resolve_maps_to_chains(rel).collect())
    assert got == [(1, 4, 3), (2, 4, 2), (3, 4, 1)]


def test_mapping_components(spark, sf001):
    m = Tables(spark, sf001).source_to_concept_map
    links = m.where(F.col("target_concept_id").isNotNull() & (F.col("target_concept_id") != 0)).select(
        "source_vocabulary_id", "source_code", "target_concept_id"
    ).collect()
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for v, c, t in links:
        a, b = find(("code", v, c)), find(("target", t))
        if a != b:
            parent[a] = b
    members = defaultdict(list)
    for node in list(parent):
        members[find(node)].append(node)
    expected = {}
    for nodes in members.values():
        codes = [n for n in nodes if n[0] == "code"]
        smallest = min(n[1] for n in nodes if n[0] == "target")
        for n in codes:
            expected[(n[1], n[2])] = (smallest, len(codes))
    got = {(r[0], r[1]): (r[2], r[3]) for r in hierarchy.mapping_components(spark, sf001).collect()}
    assert got == expected


def test_closure_through_a_hub(spark):
    # made-up edges: a hub (0) with many children and a short chain above it
    rows = [(i, 0) for i in range(1, 200)] + [(0, -1), (-1, -2)]
    edges = spark.createDataFrame(rows, "src bigint, dst bigint")
    plain = {tuple(r) for r in G.transitive_closure(edges).collect()}
    assert (5, -2, 3) in plain and len(plain) == 199 * 3 + 2 + 1
