"""Reports over the drug feed.

The records of a drug-code concept are exactly the records whose normalised key equals
the concept's code.  Per-concept figures are therefore aggregated per key first, which
Spark combines map-side so a code held by a large share of the feed collapses before
the shuffle, and only then joined to the small key-to-concept lookup.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from termsync.functions.time import utc_date, utc_month
from termsync.operators.ndc import (
    is_invalid,
    matched_ndc_keys,
    ndc_concepts,
    normalize_ndc,
    with_match_flag,
)
from termsync.operators.records import current_records
from termsync.operators.skew import salted_lookup_join


def _keyed(records: DataFrame, *cols: str) -> DataFrame:
    return normalize_ndc(records.select("drug_source_value", *cols)).drop("drug_source_value", "ndc_542")


def ndc_layout_profile(records: DataFrame, concept: DataFrame) -> DataFrame:
    """Rows and match rate per layout."""
    per_key = _keyed(records).groupBy("ndc_layout", "ndc_key").agg(F.count(F.lit(1)).alias("_n"))
    flagged = with_match_flag(per_key, concept)
    return (
        flagged.groupBy("ndc_layout")
        .agg(
            F.sum("_n").alias("n_rows"),
            F.sum(F.when(F.col("matched"), F.col("_n")).otherwise(0)).alias("n_matched"),
        )
        .select(
            "ndc_layout",
            F.col("n_rows").cast("bigint"),
            F.col("n_matched").cast("bigint"),
            (F.col("n_matched") / F.col("n_rows")).cast("double").alias("share_matched"),
        )
    )


def ndc_match_rate_by_month(records: DataFrame, concept: DataFrame) -> DataFrame:
    """Monthly share of current records whose code resolves."""
    current = current_records(records).select("drug_source_value", utc_month(F.col("recorded_at")).alias("month"))
    per_key = _keyed(current, "month").groupBy("month", "ndc_layout", "ndc_key").agg(F.count(F.lit(1)).alias("_n"))
    flagged = with_match_flag(per_key, concept)
    return (
        flagged.groupBy("month")
        .agg(
            F.sum("_n").alias("n_records"),
            F.sum(F.when(~is_invalid(), F.col("_n")).otherwise(0)).alias("n_valid"),
            F.sum(F.when(F.col("matched"), F.col("_n")).otherwise(0)).alias("n_matched"),
        )
        .select(
            "month",
            F.col("n_records").cast("bigint"),
            F.col("n_valid").cast("bigint"),
            F.col("n_matched").cast("bigint"),
            (F.col("n_matched") / F.col("n_records")).cast("double").alias("match_rate"),
        )
    )


def unmatched_ndc_top_codes(records: DataFrame, concept: DataFrame, top: int = 100) -> DataFrame:
    """The ``top`` most frequent well-formed keys that match no drug-code concept."""
    per_person = (
        _keyed(records, "person_id")
        .where(F.col("ndc_key").isNotNull())
        .groupBy("ndc_key", "person_id")
        .agg(F.count(F.lit(1)).alias("_n"))
    )
    per_key = per_person.groupBy("ndc_key").agg(
        F.sum("_n").cast("bigint").alias("n_rows"), F.count("person_id").alias("n_persons")
    )
    # one row per code by now, so a frequent code is no burden to the join
    unmatched = per_key.join(matched_ndc_keys(concept).select("ndc_key"), "ndc_key", "left_anti")
    return ranked_top(unmatched, [F.col("n_rows").desc(), F.col("ndc_key").asc()], top).select(
        "rank", "ndc_key", "n_rows", "n_persons"
    )


def ranked_top(df: DataFrame, order, top: int) -> DataFrame:
    """The first ``top`` rows in ``order`` with their 1-based ``rank``.

    ``orderBy().limit()`` runs as a per-task top-k followed by one merge of at most
    ``top`` rows per task, so the ranking window only ever sees ``top`` rows.
    """
    head = df.orderBy(*order).limit(top)
    return head.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))


def daily_drug_concept_counts(records: DataFrame, concept: DataFrame) -> DataFrame:
    """Per UTC day and drug-code concept: current records, persons, total quantity."""
    current = current_records(records).select(
        "drug_source_value", "person_id", "quantity", utc_date(F.col("recorded_at")).alias("day")
    )
    per_key = (
        _keyed(current, "person_id", "quantity", "day")
        .where(F.col("ndc_key").isNotNull())
        .groupBy("day", "ndc_key")
        .agg(
            F.count(F.lit(1)).alias("n_records"),
            F.count_distinct("person_id").alias("n_persons"),
            F.sum("quantity").alias("total_quantity"),
        )
    )
    return per_key.join(ndc_concepts(concept), "ndc_key").select(
        "day", "drug_concept_id", "n_records", "n_persons", "total_quantity"
    )


def drug_concept_person_counts(records: DataFrame, concept: DataFrame) -> DataFrame:
    """Per drug-code concept over the current records: persons, records, first and
    last start date."""
    current = current_records(records).select("drug_source_value", "person_id", "start_date")
    per_key = (
        _keyed(current, "person_id", "start_date")
        .where(F.col("ndc_key").isNotNull())
        .groupBy("ndc_key")
        .agg(
            F.count_distinct("person_id").alias("n_persons"),
            F.count(F.lit(1)).alias("n_records"),
            F.min("start_date").alias("first_start"),
            F.max("start_date").alias("last_start"),
        )
    )
    return per_key.join(ndc_concepts(concept), "ndc_key").select(
        "drug_concept_id", "n_persons", "n_records", "first_start", "last_start"
    )


def site_match_rate(records: DataFrame, concept: DataFrame) -> DataFrame:
    """Per site: malformed, unmatched and matched rows (repeats kept)."""
    per_key = _keyed(records, "site_id").groupBy("site_id", "ndc_layout", "ndc_key").agg(
        F.count(F.lit(1)).alias("_n")
    )
    return site_counts(with_match_flag(per_key, concept))


def site_counts(flagged: DataFrame) -> DataFrame:
    """Fold ``(site_id, ndc_layout, matched, _n)`` rows into per-site counts."""
    invalid = is_invalid()
    agg = flagged.groupBy("site_id").agg(
        F.sum("_n").alias("n_rows"),
        F.sum(F.when(invalid, F.col("_n")).otherwise(0)).alias("n_invalid"),
        F.sum(F.when(~invalid & ~F.col("matched"), F.col("_n")).otherwise(0)).alias("n_unmatched"),
        F.sum(F.when(~invalid & F.col("matched"), F.col("_n")).otherwise(0)).alias("n_matched"),
    )
    return agg.select(
        "site_id",
        F.col("n_rows").cast("bigint"),
        F.col("n_invalid").cast("bigint"),
        F.col("n_unmatched").cast("bigint"),
        F.col("n_matched").cast("bigint"),
        (F.col("n_matched") / F.col("n_rows")).cast("double").alias("share_matched"),
    )


def sample_unmatched_for_review(
    records: DataFrame, concept: DataFrame, per_site: int = 20, seed: int = 42
) -> DataFrame:
    """Up to ``per_site`` unmatched current records per site, drawn uniformly without
    replacement; the same ``seed`` draws the same records.

    Each record gets a pseudo-random rank from a seeded hash of its id, and the
    ``per_site`` lowest ranks are kept per site.  Spark applies that limit per task
    before the shuffle, so even a site holding a third of the feed sends only
    ``per_site`` rows per task.
    """
    current = current_records(records).select("record_id", "site_id", "drug_source_value")
    normalized = normalize_ndc(current)
    unmatched = with_match_flag(normalized, concept, balanced=True).where(~F.col("matched"))
    draw = Window.partitionBy("site_id").orderBy(F.xxhash64(F.lit(seed), F.col("record_id")), F.col("record_id"))
    return (
        unmatched.withColumn("_draw", F.row_number().over(draw))
        .where(F.col("_draw") <= per_site)
        .select("site_id", "record_id", "drug_source_value", "ndc_layout")
    )


def standard_drug_targets(concept: DataFrame, concept_relationship: DataFrame) -> DataFrame:
    """``(drug_concept_id, standard_concept_id)``: distinct valid Maps to edges from
    drug-code concepts to standard concepts."""
    standard = concept.where(F.col("standard_concept") == F.lit("S")).select(F.col("concept_id").alias("_sid"))
    edges = concept_relationship.where(
        (F.col("relationship_id") == F.lit("Maps to")) & F.col("invalid_reason").isNull()
    ).select(F.col("concept_id_1").alias("drug_concept_id"), F.col("concept_id_2").alias("standard_concept_id"))
    return edges.join(standard, F.col("standard_concept_id") == F.col("_sid"), "left_semi").distinct()


def map_drug_records_to_standard(records: DataFrame, concept: DataFrame, concept_relationship: DataFrame) -> DataFrame:
    """Each record carried from its drug-code concepts to standard drug concepts; 0
    when there is no drug concept or no standard target.

    The key-level lookup (key, drug concept, standard target) is built first; the feed
    is then joined once.
    """
    lookup = ndc_concepts(concept).join(standard_drug_targets(concept, concept_relationship), "drug_concept_id", "left")
    keyed = normalize_ndc(records.select("record_id", "person_id", "drug_source_value"))
    return salted_lookup_join(keyed, lookup, ["ndc_key"], "left").select(
        "record_id",
        "person_id",
        "ndc_key",
        "drug_concept_id",
        F.coalesce(F.col("standard_concept_id"), F.lit(0).cast("bigint")).alias("standard_concept_id"),
    )


def map_local_codes(records: DataFrame, source_map: DataFrame) -> DataFrame:
    """Each record with the distinct targets of its local code (NULL target kept as a
    value); unmatched records give one row with a NULL target and ``matched`` false."""
    targets = source_map.select(
        F.col("source_code").alias("local_code"),
        F.col("source_vocabulary_id").alias("local_vocabulary_id"),
        "target_concept_id",
    ).distinct().withColumn("_hit", F.lit(True))
    joined = salted_lookup_join(
        records.select("record_id", "person_id", "local_code", "local_vocabulary_id"),
        targets,
        ["local_code", "local_vocabulary_id"],
        "left",
    )
    return joined.select(
        "record_id",
        "person_id",
        "local_code",
        "local_vocabulary_id",
        "target_concept_id",
        F.coalesce(F.col("_hit"), F.lit(False)).alias("matched"),
    )


def unmapped_local_code_frequency(records: DataFrame, source_map: DataFrame) -> DataFrame:
    """Local codes used by records that the map lacks, with records, persons and the
    latest event time."""
    per_person = (
        records.where(F.col("local_code").isNotNull())
        .groupBy("local_vocabulary_id", "local_code", "person_id")
        .agg(F.count(F.lit(1)).alias("_n"), F.max("recorded_at").alias("_last"))
    )
    keys = source_map.select(
        F.col("source_code").alias("local_code"), F.col("source_vocabulary_id").alias("local_vocabulary_id")
    ).distinct().withColumn("_mapped", F.lit(True))
    unmapped = salted_lookup_join(per_person, keys, ["local_code", "local_vocabulary_id"], "left").where(
        F.col("_mapped").isNull()
    )
    return unmapped.groupBy("local_vocabulary_id", "local_code").agg(
        F.sum("_n").cast("bigint").alias("n_records"),
        F.count_distinct("person_id").alias("n_persons"),
        F.max("_last").alias("last_recorded_at"),
    )
