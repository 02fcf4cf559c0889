"""Domain prediction by held-out accuracy; target suggestions against brute force."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from termsync.operators import suggestions as S
from termsync.plans import suggestions
from termsync.schemas import CONCEPT
from termsync.sources.tables import Tables
from tests.test_semantics import map_rows


def test_domain_prediction_held_out_accuracy(spark, sf001):
    t = Tables(spark, sf001)
    labelled = S.labelled_map_rows(t.source_to_concept_map, t.concept)
    codes = labelled.select("source_vocabulary_id", "source_code").distinct().withColumn("_u", F.rand(11))
    split = labelled.join(codes, ["source_vocabulary_id", "source_code"], "left")
    train = split.where(F.col("_u") >= 0.2).drop("_u")
    held = split.where(F.col("_u") < 0.2).drop("_u")
    model = S.train_domain_model(train)
    pred = S.predict_domains(model, held.select("source_vocabulary_id", "source_code", "source_code_description", "label_domain"))
    total = pred.count()
    right = pred.where(F.col("predicted_domain_id") == F.col("label_domain")).count()
    assert total > 50 and right / total >= 0.85
    scores = pred.agg(F.min("score"), F.max("score")).first()
    assert 0.0 <= scores[0] <= scores[1] <= 1.0


def test_predict_source_domain_covers_unlabelled_codes(spark, sf001):
    out = suggestions.predict_source_domain(spark, sf001)
    keys = ["source_vocabulary_id", "source_code", "source_code_description"]
    assert out.count() == out.select(*keys).distinct().count() > 0
    labels = {r[0] for r in Tables(spark, sf001).concept.select("domain_id").distinct().collect()}
    assert {r[0] for r in out.select("predicted_domain_id").distinct().collect()} <= labels


def _words(text):
    return frozenset(w.lower() for w in text.split()) if text is not None else frozenset()


def test_suggest_target_concepts_matches_brute_force(spark, sf001):
    t = Tables(spark, sf001)
    codes = S.unresolved_codes(t.source_to_concept_map, t.concept).collect()
    cands = t.concept.where((F.col("standard_concept") == "S") & F.col("invalid_reason").isNull()).select(
        "concept_id", "concept_name"
    ).collect()
    cand_words = [(c["concept_id"], {w.lower() for w in c["concept_name"].split()}) for c in cands if c["concept_name"]]
    expected = set()
    for v, code, desc in codes:
        q = {w.lower() for w in desc.split()}
        if not q:
            continue
        scored = []
        for cid, cw in cand_words:
            inter = len(q & cw)
            if inter:
                scored.append((-inter / len(q | cw), cid))
        scored.sort()
        for rank, (neg, cid) in enumerate(scored[:3], start=1):
            expected.add((v, code, desc, rank, cid, round(-neg, 9)))
    got = {
        (r[0], r[1], r[2], r[3], r[4], round(r[5], 9))
        for r in suggestions.suggest_target_concepts(spark, sf001).collect()
    }
    assert got == expected


def test_suggestions_are_the_same_however_words_are_dealt_into_blocks(spark, monkeypatch):
    monkeypatch.setattr(S, "CODES_IN_BLOCK", 2)
    monkeypatch.setattr(S, "CONCEPTS_IN_BLOCK", 3)
    day = dt.date(2024, 1, 1)
    names = {i: name for i, name in enumerate(["a b", "B a", "a  b b", "a b", "a", "c d e", "x", "c d", None, " "], start=1)}
    concept = spark.createDataFrame([(i, name, "Drug", "V", "c", "S", str(i), day, day, None) for i, name in names.items()], CONCEPT)
    texts = {"k1": "b A", "k2": "a b", "k3": "a c", "k4": "none", "k5": "", "k6": "d c e f"}
    found = S.suggest_target_concepts(map_rows(spark, [(code, "V", text, 0) for code, text in texts.items()]), concept).collect()
    expected = set()
    for code, text in texts.items():
        asked = _words(text)
        scored = sorted((-len(asked & _words(name)) / len(asked | _words(name)), i) for i, name in names.items() if asked & _words(name))
        expected |= {("V", code, text, rank, i, -score) for rank, (score, i) in enumerate(scored[:3], start=1)}
    assert {tuple(r) for r in found} == expected and len(found) == len(expected)
