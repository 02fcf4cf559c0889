"""Random strings are secrets even where they resemble paths, dates or identifiers.
All texts and credentials are made up for the tests."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from termsync.llm import secrets

SECRET = {
    "path": "example.com/reset/k3j9x0q8z7w6v5u4t3s2r1",
    "small letters": "qzxkvjwbpfhgmtdrcnlsy",
    "mixed letters": "key: hQzXkVwJbPfGtMdRcNlSyKq",
    "after a date": "2024-09-27_Zx9Qw3Er7Ty1Ui5Op2As",
}
HARMLESS = {
    "path": "example.com/news/world-europe-12345678/the-quick-brown-fox-jumps",
    "words": "getHttpRequestHandlerByName some_long_function_name2 unverantwortlicherweise",
    "date": "2024-09-27T12-34-56-123 2024-09-27-how-to-bake-fresh-bread",
    "uuid in a path": "example.com/item/123e4567-e89b-12d3-a456-426614174000",
}


@pytest.fixture(scope="module")
def found(spark):
    rows = [(f"secret {k}", v) for k, v in SECRET.items()] + [(f"harmless {k}", v) for k, v in HARMLESS.items()]
    docs = secrets.find_secrets(spark.createDataFrame(rows, "doc_id string, text string"))
    return {r["doc_id"]: r["kinds"] for r in docs.select("doc.doc_id", F.col("spans.kind").alias("kinds")).collect()}


@pytest.mark.parametrize("name", SECRET)
def test_random_strings_are_found(found, name):
    assert found[f"secret {name}"] == ["entropy"]


@pytest.mark.parametrize("name", HARMLESS)
def test_usual_strings_are_left(found, name):
    assert found[f"harmless {name}"] == []
