"""Approximate aggregates with a bounded state per group.

Distinct counts use Apache DataSketches HLL sketches (``hll_sketch_agg``).  Sketches
are built per drug-code key, combined map-side, joined to the small key-to-concept
lookup and merged with ``hll_union_agg``.  While a sketch holds few values it keeps
them as exact coupons, so small counts come out exact; at ``lg_k = 14`` the relative
standard error of large counts is about 0.8%.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from termsync.functions.text import strip_ws
from termsync.operators.ndc import ndc_concepts, normalize_ndc
from termsync.operators.records import current_records

DEFAULT_LG_K = 14


def approx_distinct_persons_per_concept(records: DataFrame, concept: DataFrame, lg_k: int = DEFAULT_LG_K) -> DataFrame:
    """Estimated distinct persons and exact row count per drug-code concept."""
    keyed = normalize_ndc(records.select("drug_source_value", "person_id")).where(F.col("ndc_key").isNotNull())
    per_key = keyed.groupBy("ndc_key").agg(
        F.hll_sketch_agg("person_id", lg_k).alias("_sketch"), F.count(F.lit(1)).alias("_n")
    )
    per_concept = per_key.join(ndc_concepts(concept), "ndc_key").groupBy("drug_concept_id").agg(
        F.hll_union_agg("_sketch").alias("_sketch"), F.sum("_n").alias("n_rows")
    )
    return per_concept.select(
        "drug_concept_id",
        F.hll_sketch_estimate("_sketch").cast("double").alias("est_persons"),
        F.col("n_rows").cast("bigint"),
    )


def approx_top_ndc_codes(records: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Keys holding at least ``min_share`` of the well-formed codes, with their counts.

    Counting per key is a hash aggregate whose state is one row per distinct key and
    task; the total is a scalar subquery, so no row reaches the Spark driver.  The
    counts are exact, which is within any error allowance.
    """
    keyed = normalize_ndc(records.select("drug_source_value")).where(F.col("ndc_key").isNotNull())
    per_key = keyed.groupBy("ndc_key").agg(F.count(F.lit(1)).alias("_n"))
    total = keyed.agg(F.count(F.lit(1)).alias("n")).scalar()
    return per_key.where(F.col("_n") >= F.lit(min_share) * total).select(
        "ndc_key",
        F.col("_n").cast("double").alias("est_rows"),
        (F.col("_n") / total).cast("double").alias("share"),
    )


def approx_days_supply_quantiles(
    records: DataFrame, concept: DataFrame, accuracy: int = 10_000
) -> DataFrame:
    """Approximate median and 90th percentile of ``days_supply`` per drug-code concept
    over the current records; ``accuracy`` bounds the rank error by ``n / accuracy``."""
    current = current_records(records).select("drug_source_value", "days_supply")
    keyed = normalize_ndc(current).where(F.col("ndc_key").isNotNull() & F.col("days_supply").isNotNull())
    per_key = keyed.groupBy("ndc_key").agg(
        F.percentile_approx("days_supply", [0.5, 0.9], accuracy).alias("_q"),
        F.count(F.lit(1)).alias("n_values"),
    )
    return per_key.join(ndc_concepts(concept), "ndc_key").select(
        "drug_concept_id",
        F.col("_q")[0].cast("double").alias("p50"),
        F.col("_q")[1].cast("double").alias("p90"),
        F.col("n_values").cast("bigint"),
    )


def approx_distinct_codes_per_vocabulary(
    source_map: DataFrame, submissions: DataFrame, lg_k: int = DEFAULT_LG_K
) -> DataFrame:
    """Estimated distinct local codes per vocabulary over the map and the submissions."""
    pairs = source_map.select(
        "source_vocabulary_id", F.col("source_code").alias("_code")
    ).unionByName(
        submissions.select("source_vocabulary_id", strip_ws(F.col("source_value")).alias("_code"))
    ).where(F.col("_code").isNotNull() & (F.col("_code") != F.lit("")))
    return pairs.groupBy("source_vocabulary_id").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("_code", lg_k)).cast("double").alias("est_codes")
    )
