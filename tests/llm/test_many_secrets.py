"""Texts with very many secrets.  All strings are made up for the test."""

from __future__ import annotations

import random

from termsync.llm import secrets


def test_places_of_many_matches(spark):
    random_ = random.Random(0)
    docs = []
    for n in (0, 1, 128, 643):
        text, expected = "é", []
        for _ in range(n):
            text += " " * random_.randint(1, 3)
            expected.append((len(text), len(text) + 16))
            text += "".join(random_.choices("0123456789abcdef", k=16))
        docs.append((n, text, expected))
    found = secrets.find_secrets(spark.createDataFrame([d[:2] for d in docs], "doc_id int, text string")).collect()
    spans = {r["doc"]["doc_id"]: [(s["start"], s["end"]) for s in r["spans"] if s["kind"] == "hex"] for r in found}
    assert spans == {n: expected for n, _, expected in docs}
