"""Jobs that help map unresolved local codes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from termsync.operators import suggestions as S
from termsync.sources.tables import Tables


def predict_source_domain(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predicted domain, with its probability, of each map code that has no resolved target."""
    t = Tables(spark, tables_dir)
    return S.predict_source_domain(t.source_to_concept_map, t.concept)


def suggest_target_concepts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The three valid standard concepts whose names share the most words with each unresolved code."""
    t = Tables(spark, tables_dir)
    return S.suggest_target_concepts(t.source_to_concept_map, t.concept)
