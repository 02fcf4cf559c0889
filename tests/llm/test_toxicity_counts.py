"""What the toxicity models count.  All texts and labels are made up for the tests."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from termsync.llm import toxicity


def test_rare_runs_count_as_continuations():
    """One occurrence among very many is a continuation like any other."""
    known, _ = toxicity.runs(pa.array(["you vile goblin"]))
    rare, _ = toxicity.runs(pa.array(["a kind gob"]))
    run = np.unique(np.concatenate([known, rare]))
    toxic = np.where(np.isin(run, known), 1e12, 0).astype(np.float32)
    ordinary = np.where(run == known[0], 1e12, 0).astype(np.float32)
    with_rare = toxicity.log_ratios(run, toxic, ordinary)
    own = np.isin(run, known)
    assert (with_rare != toxicity.log_ratios(run[own], toxic[own], ordinary[own])).any()


def test_all_labelled_texts_are_counted(spark, monkeypatch):
    """However few rows calibrate the score, every other label teaches the models."""
    counted = []
    log_ratios = toxicity.log_ratios

    def watched(run, toxic, ordinary, *others):
        counted.append((toxic.sum(), ordinary.sum()))
        return log_ratios(run, toxic, ordinary, *others)

    monkeypatch.setattr(toxicity, "log_ratios", watched)
    docs = spark.createDataFrame([(i, "you vile goblin" if i % 4 == 0 else "you kind friend") for i in range(400)], "doc_id long, text string")
    labels = docs.select("doc_id", (F.col("doc_id") % 4 == 0).cast("int").alias("toxic"))
    assert toxicity.score_toxicity(docs, labels, F.lit(False), "doc_id", "text", "toxic", 40).count() == 400
    teaching = labels.where(F.pmod(F.xxhash64("doc_id"), F.lit(4)) != 0)
    n_toxic = teaching.where("toxic = 1").count()
    assert counted == [(15 * n_toxic, 15 * (teaching.count() - n_toxic))]
