"""Drug exposures (current drug records with their standard drugs) and the eras they form."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from termsync.operators.drug_reports import standard_drug_targets
from termsync.operators.ndc import ndc_concepts, normalize_ndc
from termsync.operators.records import current_records
from termsync.operators.skew import salted_lookup_join
from termsync.sources.workspace import materialize

#: What tells the current version of a record and its drug, besides ``record_id``.
CODE_COLUMNS = ["loaded_at", "drug_source_value", "local_code", "local_vocabulary_id"]


def _drugs_of_codes(concept: DataFrame, concept_relationship: DataFrame, map_in_force: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The standard drugs (``coded_drug``) and smallest concept (``source_drug``) of each drug code,
    and the standard drugs of each local code (``local_drug``)."""
    drugs = concept.where((F.col("standard_concept") == "S") & (F.col("domain_id") == "Drug") & (F.col("concept_id") != 0))
    drugs = drugs.select("concept_id").distinct()
    codes = ndc_concepts(concept)
    standard = standard_drug_targets(concept, concept_relationship).join(
        drugs.withColumnRenamed("concept_id", "standard_concept_id"), "standard_concept_id", "left_semi"
    )
    by_code = codes.join(standard, "drug_concept_id").select("ndc_key", F.col("standard_concept_id").alias("coded_drug")).distinct()
    by_code = codes.groupBy("ndc_key").agg(F.min("drug_concept_id").alias("source_drug")).join(by_code, "ndc_key", "left")
    by_local_code = (
        map_in_force.select(
            F.col("source_code").alias("local_code"),
            F.col("source_vocabulary_id").alias("local_vocabulary_id"),
            F.col("target_concept_id").alias("local_drug"),
        )
        .distinct()
        .join(drugs.withColumnRenamed("concept_id", "local_drug"), "local_drug", "left_semi")
    )
    return by_code, by_local_code


def records_with_drugs(records: DataFrame, concept: DataFrame, concept_relationship: DataFrame, map_in_force: DataFrame) -> DataFrame:
    """Every current record once for each of its standard drugs, as ``drug_concept_id``.

    The drugs of a record come from its drug code, whose smallest concept is ``source_drug``.
    Where that leads to none, they are the targets of its local code in ``map_in_force``; a
    record without either keeps one row with drug 0.  All other columns of ``records`` travel
    along, so leave out those that are not needed.
    """
    by_code, by_local_code = _drugs_of_codes(concept, concept_relationship, map_in_force)
    current = normalize_ndc(current_records(records)).drop("loaded_at", "ndc_layout", "ndc_542")
    current = materialize(current, "current_drug_records")
    coded = salted_lookup_join(current, by_code, ["ndc_key"])
    # a record whose drug code led to a drug must not match by its local code as well
    coded = coded.withColumn("local_code", F.when(F.col("coded_drug").isNull(), F.col("local_code")))
    found = salted_lookup_join(coded, by_local_code, ["local_code", "local_vocabulary_id"], counted=current)
    return found.withColumn("drug_concept_id", F.coalesce("coded_drug", "local_drug", F.lit(0).cast("long"))).drop("coded_drug", "local_drug")


def _last_day() -> Column:
    return F.date_add("start_date", F.when(F.col("days_supply") > 0, F.col("days_supply") - 1).otherwise(0))


def exposure_dates(records: DataFrame, concept: DataFrame, concept_relationship: DataFrame, map_in_force: DataFrame) -> DataFrame:
    """The rows of :func:`drug_exposures` with a known drug, by person, drug and dates only.

    That is all that eras need, so nothing else of a record is moved or written.  Local codes are
    looked up first, for the records that have one; the rest meet them at the drug codes.
    """
    by_code, by_local_code = _drugs_of_codes(concept, concept_relationship, map_in_force)
    local = ["local_code", "local_vocabulary_id"]
    current = normalize_ndc(current_records(records.select("record_id", "person_id", "start_date", "days_supply", *CODE_COLUMNS)))
    current = materialize(current.select("person_id", "start_date", "days_supply", "ndc_key", *local), "current_drug_records")
    has_local = F.col("local_code").isNotNull() & F.col("local_vocabulary_id").isNotNull()
    local_drugs = by_local_code.groupBy(*local).agg(F.collect_set("local_drug").alias("local_drugs"))
    known = salted_lookup_join(current.where(has_local), local_drugs, local).drop(*local)
    known = known.unionByName(current.where(~has_local).drop(*local), allowMissingColumns=True)
    found = salted_lookup_join(known, by_code.select("ndc_key", "coded_drug"), ["ndc_key"], counted=current)
    # a record whose drug code leads to a drug does not match by its local code as well
    drugs = F.when(F.col("coded_drug").isNotNull(), F.array("coded_drug")).otherwise(F.col("local_drugs"))
    return found.select(
        "person_id",
        F.explode(drugs).alias("drug_concept_id"),
        F.col("start_date").alias("drug_exposure_start_date"),
        _last_day().alias("drug_exposure_end_date"),
    )


def drug_exposures(records: DataFrame, concept: DataFrame, concept_relationship: DataFrame, map_in_force: DataFrame) -> DataFrame:
    """One row per current record and distinct standard drug (see :func:`records_with_drugs`),
    without an id yet.  An exposure without a positive ``days_supply`` ends on the day it starts.
    """
    columns = ["record_id", "person_id", "start_date", "days_supply", "quantity", *CODE_COLUMNS]
    found = records_with_drugs(records.select(*columns), concept, concept_relationship, map_in_force)
    return found.select(
        "record_id",
        "person_id",
        "drug_concept_id",
        F.col("start_date").alias("drug_exposure_start_date"),
        _last_day().alias("drug_exposure_end_date"),
        "days_supply",
        "quantity",
        "drug_source_value",
        F.coalesce("source_drug", F.lit(0).cast("long")).alias("drug_source_concept_id"),
    )


def drug_eras(exposures: DataFrame, concept: DataFrame, ancestors: DataFrame, max_gap_days: int = 30) -> DataFrame:
    """Exposures of one person to one ingredient, joined across gaps of up to ``max_gap_days``.

    A gap runs from the latest end so far to the next start.  ``gap_days`` counts the days of
    the era that no exposure covers.  Exposures with equal dates are counted together first.
    ``exposures`` is read twice, so it should be a written table.
    """
    ingredients = concept.where(F.col("concept_class_id") == "Ingredient").select(F.col("concept_id").alias("ancestor_concept_id"))
    lookup = ancestors.join(ingredients.distinct(), "ancestor_concept_id", "left_semi").select(
        F.col("descendant_concept_id").alias("drug_concept_id"), F.col("ancestor_concept_id").alias("ingredient")
    )
    start, end = F.col("drug_exposure_start_date"), F.col("drug_exposure_end_date")
    taken = exposures.where(F.col("drug_concept_id") != 0).select("person_id", "drug_concept_id", start.alias("start"), end.alias("end"))
    # everything from here on happens within a person and ingredient, so rows are moved only once
    dated = (
        salted_lookup_join(taken, lookup.distinct(), ["drug_concept_id"], "inner")
        .repartition("person_id", "ingredient")
        .groupBy("person_id", "ingredient", "start", "end")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    in_order = Window.partitionBy("person_id", "ingredient").orderBy("start", "end")
    covered_to = F.max("end").over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    gap = F.datediff("start", "covered_to")
    marked = dated.withColumn("covered_to", covered_to).withColumn("opens", F.coalesce(gap > max_gap_days, F.lit(True)))
    return (
        marked.withColumn("era", F.sum(F.col("opens").cast("long")).over(in_order.rowsBetween(Window.unboundedPreceding, 0)))
        .groupBy("person_id", F.col("ingredient").alias("drug_concept_id"), "era")
        .agg(
            F.min("start").alias("drug_era_start_date"),
            F.max("end").alias("drug_era_end_date"),
            F.sum("n").alias("drug_exposure_count"),
            F.sum(F.when(F.col("opens"), 0).otherwise(F.greatest(gap - 1, F.lit(0)))).cast("long").alias("gap_days"),
        )
        .drop("era")
    )
