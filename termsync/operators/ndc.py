"""Drug-code normalisation and lookup among drug-code concepts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from termsync.functions.ndc import INVALID, with_ndc_columns
from termsync.operators.skew import salted_lookup_join

NDC_VOCABULARY = "NDC"


def normalize_ndc(records: DataFrame, raw_col: str = "drug_source_value") -> DataFrame:
    """``records`` with ``ndc_layout``, ``ndc_542`` and ``ndc_key`` added."""
    return with_ndc_columns(records, raw_col)


def ndc_concepts(concept: DataFrame, vocabulary_id: str = NDC_VOCABULARY) -> DataFrame:
    """Key-to-concept lookup: ``(ndc_key, drug_concept_id)`` of the drug-code concepts.

    Validity and standard status are not checked.  A code held by several concepts
    gives several rows.
    """
    return concept.where(F.col("vocabulary_id") == F.lit(vocabulary_id)).select(
        F.col("concept_code").alias("ndc_key"), F.col("concept_id").alias("drug_concept_id")
    ).where(F.col("ndc_key").isNotNull())


def matched_ndc_keys(concept: DataFrame, vocabulary_id: str = NDC_VOCABULARY) -> DataFrame:
    """Distinct keys that resolve to at least one drug-code concept, flagged ``_matched``."""
    return (
        ndc_concepts(concept, vocabulary_id)
        .select("ndc_key")
        .distinct()
        .withColumn("_matched", F.lit(True))
    )


def match_ndc(
    records: DataFrame, concept: DataFrame, raw_col: str = "drug_source_value", balanced: bool = True
) -> DataFrame:
    """Normalise and look up each record; unmatched and invalid rows are kept with a
    NULL ``drug_concept_id``, and a key held by several concepts gives one row each.

    ``balanced`` salts hot codes and NULL keys (see :mod:`termsync.operators.skew`);
    streams pass ``False`` and join each micro-batch directly.
    """
    normalized = normalize_ndc(records, raw_col)
    lookup = ndc_concepts(concept)
    if balanced:
        return salted_lookup_join(normalized, lookup, ["ndc_key"], "left")
    return normalized.join(lookup, "ndc_key", "left").select(*normalized.columns, "drug_concept_id")


def with_match_flag(df: DataFrame, concept: DataFrame, balanced: bool = False) -> DataFrame:
    """Add boolean ``matched``: the row's ``ndc_key`` resolves to some concept.

    Reports call this on rows already aggregated per code; row-level callers pass
    ``balanced=True`` to salt hot codes.
    """
    keys = matched_ndc_keys(concept)
    joined = salted_lookup_join(df, keys, ["ndc_key"], "left") if balanced else df.join(keys, "ndc_key", "left")
    return joined.withColumn("matched", F.coalesce(F.col("_matched"), F.lit(False))).drop("_matched")


def is_invalid(layout_col: str = "ndc_layout"):
    """True where the layout column says the code is invalid."""
    return F.col(layout_col) == F.lit(INVALID)
