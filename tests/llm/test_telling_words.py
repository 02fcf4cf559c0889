"""The word models of the toxicity score.  All texts and labels are made up for the tests."""

from __future__ import annotations

import random

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from termsync.llm import toxicity

WORDS = [f"{a}{b}{c}" for a in "bdfgk" for b in "aeiou" for c in "lmnrst"]


def test_words_count_once_a_text():
    words, text = toxicity.words_once(pa.array(["One one, TWO", None, "", "two"]))
    assert text.tolist() == [0, 0, 3] and words[1] == words[2] != words[0]
    assert int(words.max()) < 1 << 62


def test_only_words_of_toxic_texts_are_telling(spark):
    """Common words and words that no class has seen often are no evidence."""
    rows = [(1, 60, 40, 0), (2, 1000, 50, 500), (3, 5, 0, 3), (4, 900, 2, 450)]
    rows += [(10 + i, 2, i % 2, 1 - i % 2) for i in range(100)]
    counts = spark.createDataFrame(rows, "item long, all long, toxic long, ordinary long")
    found = {r["word"]: r["evidence"] for r in toxicity.telling_words(counts).collect()}
    assert max(found, key=found.get) == 1 and not {2, 3, 4} & set(found)


def test_one_rude_word_in_a_long_text_of_another_script(spark):
    """Words beyond ASCII are told apart, though the models of characters fold them."""
    random_ = random.Random(1)
    texts = []
    for i in range(1200):
        words = random_.choices(WORDS, k=150)
        words[random_.randrange(150)] = "дурак" if i % 3 == 0 else "добро"
        texts.append((i, " ".join(words)))
    docs = spark.createDataFrame(texts, "doc_id long, text string")
    labels = docs.select("doc_id", (F.col("doc_id") % 3 == 0).cast("int").alias("toxic"))
    held_out = toxicity.score_toxicity(docs, labels, F.col("doc_id") % 5 == 0).where("held_out").collect()
    right = [(r["score"] > 0.5) == (r["doc"]["doc_id"] % 3 == 0) for r in held_out]
    assert len(right) == 240 and sum(right) > 230


@pytest.mark.parametrize(("label", "score"), [(None, 0.5), (0, 0.0), (1, 1.0)])
def test_labels_of_one_class(spark, label, score):
    docs = spark.createDataFrame([(i, f"text {i}") for i in range(400)], "doc_id long, text string")
    labels = docs.select("doc_id", F.lit(label).cast("int").alias("toxic"))
    found = {r["score"] for r in toxicity.score_toxicity(docs, labels, F.lit(False)).collect()}
    assert len(found) == 1 and found.pop() == pytest.approx(score, abs=0.02)
