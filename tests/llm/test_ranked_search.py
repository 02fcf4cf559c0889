"""Ranked search against scoring every document.  All texts are made up for the tests."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import numpy as np
import pytest

from termsync.llm import ranked_search

#: Columns that clash with names the operator uses itself.
DOCS = "doc_id long, text string, id long, term string, score double"
ITEMS = "item_id string, text string, query long, item long"
FOLD = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def words_of(text):
    return [word.translate(FOLD) for word in re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", text or "")]


def score_all(docs, items, k):
    counted = [(i, Counter(words_of(text))) for i, text in docs if i is not None]
    counted = [(i, words, words.total()) for i, words in counted if words]
    n_docs, n_words = len(counted), sum(n for *_, n in counted)
    having = Counter(word for _, words, _ in counted for word in words)
    for item, text in items:
        weights = [(w, math.floor(1000 * math.log((2 * n_docs + 2) / (2 * having[w] + 1)))) for w in words_of(text) if having[w]]
        scores = []
        for i, words, n in counted:
            length = 75 + 25 * n * n_docs // n_words
            scores.append((-sum(x * (10**9 * words[w] // (1000 * words[w] + 12 * length)) for w, x in weights), i))
        yield from [(item, rank, i, -s) for rank, (s, i) in enumerate(sorted(scores)[:k], 1) if s < 0]


@pytest.mark.parametrize(("shard_bytes", "block_words"), [(8 << 20, 50_000), (2_000, 10)])
def test_ranking_equals_scoring_every_document(spark, shard_bytes, block_words):
    pick = random.Random(1)
    common = [f"w{int(pick.paretovariate(0.7)) % 300}" for _ in range(20_000)]
    docs = [(i, " ".join(pick.choices(common, k=pick.randint(1, 80)))) for i in range(400)]
    docs += [(i, "w1 W2, é") for i in range(400, 460)]  # ties
    docs += [(500, None), (501, ""), (502, "..."), (3, "w1 w7 again"), (None, "w1 w2"), (503, "w5 " * 60_000 + "rare")]
    items = [(str(i), " ".join(pick.choices(common, k=12))) for i in range(20)]
    items += [("tie", "w2 É é w2"), ("none", None), ("blank", " "), ("unknown", "xyz"), ("rare", "Rare w5"), ("0", "w3")]
    docs_frame = spark.createDataFrame([(*row, 1, "x", 0.5) for row in docs], DOCS)
    items_frame = spark.createDataFrame([(*row, 1, 2) for row in items], ITEMS)
    found = ranked_search.rank_documents(docs_frame, items_frame, k=7, shard_bytes=shard_bytes, block_words=block_words)
    assert sorted(map(tuple, found.collect())) == sorted(score_all(docs, items, 7))


def test_a_search_ends_before_the_lists_do():
    """One document leads both lists by far, so the places after it need not be read."""
    n = 10_000
    lists = [(np.arange(n), np.where(np.arange(n) == 0, 900, 5)), (np.arange(n), np.where(np.arange(n) == 0, 800, 4))]
    docs, impacts = (np.concatenate(column).astype("<i4").tobytes() for column in zip(*lists))
    terms, ends = np.array([3, 8], "<i8"), np.array([n, 2 * n], "<i8")
    shard = ranked_search.Shard(np.arange(n).astype("<i8").tobytes(), terms.tobytes(), ends.tobytes(), docs, impacts)
    looked_up = []
    own_search = np.unique

    def count(values):
        looked_up.append(len(values))
        return own_search(values)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(ranked_search.np, "unique", count)
        ids, scores = shard.best(terms, np.array([1, 2]), 1)
    assert ids.tolist() == [0] and scores.tolist() == [2500] and sum(looked_up) <= 4 * ranked_search.STEP


def test_empty_tables(spark):
    docs, items = spark.createDataFrame([(1, "a", 1, "x", 0.5)], DOCS), spark.createDataFrame([("1", "a", 1, 2)], ITEMS)
    assert ranked_search.rank_documents(docs.limit(0), items).count() == 0
    assert ranked_search.rank_documents(docs, items.limit(0)).count() == 0
