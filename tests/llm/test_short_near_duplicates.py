"""Near-duplicates among very short texts.  All texts are made up for the tests."""

from __future__ import annotations

from termsync.llm import near_duplicates


def test_short_texts_with_one_more_word_are_linked(spark):
    """Four shingles against the same four and a fifth: a similarity of exactly 0.8."""
    rows = []
    for i in range(3000):
        text = " ".join(f"w{i}x{j}" for j in range(7))
        rows += [(2 * i, text), (2 * i + 1, f"{text} more{i}")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = near_duplicates.near_duplicate_groups(docs, shingle_words=4).select("doc.doc_id", "component_id").collect()
    assert len(found) == len(rows)
    assert [r["doc_id"] for r in found if r["component_id"] != r["doc_id"] // 2 * 2] == []
