"""Large vector components, and ranges of similar vectors that a search can skip."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from termsync.llm import vector_search


def test_large_components_score_exactly(spark):
    values = [[1.0, 0.0], [5000.0, 0.0], [6000.0, 0.5], [-3_000_000.0, 1.0], [3_000_000.0, -3_000_000.0]]
    frame = spark.createDataFrame(list(enumerate(values)), "vec_id long, embedding array<double>")
    found = vector_search.top_k_neighbours(frame, F.col("vec_id") != 1, k=4).collect()
    units = [[int(64 * x) for x in vector] for vector in values]
    expected = []
    for q in (0, 2, 3, 4):
        scores = sorted((-sum(a * b for a, b in zip(units[q], own)), i) for i, own in enumerate(units) if i != q)
        expected += [(q, rank, i, -score) for rank, (score, i) in enumerate(scores, 1)]
    assert sorted(map(tuple, found)) == expected


def test_ranges_of_unlike_vectors_are_skipped(monkeypatch):
    random = np.random.default_rng(1)
    centres = random.integers(-300, 300, (32, 16))
    vectors = (np.repeat(centres, vector_search.RANGE, 0) + random.integers(-5, 6, (32 * vector_search.RANGE, 16)))[random.permutation(32 * vector_search.RANGE)]
    ids = random.permutation(len(vectors))
    scored = []
    own = vector_search._better
    monkeypatch.setattr(vector_search, "_better", lambda best, queries, *rest: scored.append(len(queries)) or own(best, queries, *rest))
    queries = np.arange(40)
    query, found, score = vector_search.best_in_block(queries, vectors[:40], np.arange(len(vectors)), ids, vectors, 20)
    for q in queries:
        scores = vectors @ vectors[q]
        expected = [i for i in np.lexsort((ids, -scores)) if i != q][:20]
        assert sorted(found[query == q]) == sorted(expected) and sorted(score[query == q]) == sorted(scores[expected])
    assert sum(scored) < 0.25 * len(queries) * 32
