"""Analyses of who takes which ingredient, when, and in which order."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from termsync.operators.records import current_records
from termsync.operators.skew import salted_lookup_join
from termsync.sources.workspace import materialize

DAYS_IN_BLOCK = 64


def _ingredient_lookup(ingredients: DataFrame) -> DataFrame:
    """``ingredients`` as :func:`termsync.operators.ancestors.ingredient_descendants` returns it."""
    return ingredients.select(F.col("descendant_concept_id").alias("drug_concept_id"), F.col("ancestor_concept_id").alias("ingredient"))


def concurrent_use(exposures: DataFrame, ingredients: DataFrame) -> DataFrame:
    """For every pair of ingredients, the persons who take both on one day, and on how many days.

    The days on which a person takes an ingredient are kept as bits, 64 days to a number, so
    exposures that overlap or repeat count once.  Two ingredients share the days on which both
    have a bit.  A person's use is thus compared within 64 days at a time and never as a whole.
    """
    taken = salted_lookup_join(
        exposures.select("person_id", "drug_concept_id", "drug_exposure_start_date", "drug_exposure_end_date").distinct(),
        _ingredient_lookup(ingredients),
        ["drug_concept_id"],
        "inner",
    )
    first, last = F.unix_date("drug_exposure_start_date"), F.unix_date("drug_exposure_end_date")
    blocks = F.sequence(F.floor(first / DAYS_IN_BLOCK), F.floor(last / DAYS_IN_BLOCK))
    dated = taken.select("person_id", "ingredient", first.alias("first"), last.alias("last"), F.explode(blocks).alias("block"))
    begin = F.greatest(F.col("first") - F.col("block") * DAYS_IN_BLOCK, F.lit(0))
    end = F.least(F.col("last") - F.col("block") * DAYS_IN_BLOCK, F.lit(DAYS_IN_BLOCK - 1))
    days = F.call_function(
        "shiftleft",
        F.call_function("shiftrightunsigned", F.lit(-1).cast("long"), (DAYS_IN_BLOCK - 1 - end + begin).cast("int")),
        begin.cast("int"),
    )
    by_block = (
        dated.groupBy("person_id", "block", "ingredient")
        .agg(F.bit_or(days).alias("days"))
        .groupBy("person_id", "block")
        .agg(F.collect_list(F.struct("ingredient", "days")).alias("taken"))
        .where(F.size("taken") > 1)
    )

    def shared_days(a: Column, b: Column) -> Column:
        return a["days"].bitwiseAND(b["days"])

    def pairs_of(a: Column) -> Column:
        others = F.filter("taken", lambda b: (b["ingredient"] > a["ingredient"]) & (shared_days(a, b) != 0))
        return F.transform(others, lambda b: F.struct(a["ingredient"].alias("one"), b["ingredient"].alias("other"), F.bit_count(shared_days(a, b)).alias("n")))

    pairs = by_block.select("person_id", F.explode(F.flatten(F.transform("taken", pairs_of))).alias("pair"))
    per_person = pairs.groupBy("pair.one", "pair.other", "person_id").agg(F.sum("pair.n").alias("n"))
    return per_person.groupBy(F.col("one").alias("ingredient_concept_id_1"), F.col("other").alias("ingredient_concept_id_2")).agg(
        F.count(F.lit(1)).alias("n_persons"), F.sum("n").alias("n_days")
    )


def exposure_totals(records: DataFrame, ingredients: DataFrame) -> DataFrame:
    """Exposed records and persons by site, month and ingredient, with the totals over any of them.

    ``records`` has a row per record and drug, as
    :func:`termsync.operators.exposures.records_with_drugs` gives it.  NULL in a column means
    all its values.  A record is counted once before it is added up, with and without its
    ingredients, so no distinct count has to see all records of a total.
    """
    month = F.date_format("start_date", "yyyy-MM").alias("month")
    rows = records.where(F.col("drug_concept_id") != 0).select("record_id", "person_id", "site_id", month, "drug_concept_id")
    lookup = _ingredient_lookup(ingredients)
    exposed = salted_lookup_join(rows, lookup, ["drug_concept_id"], "inner").drop("drug_concept_id").distinct()
    exposed = materialize(exposed, "exposed_records")
    keys = ["person_id", "site_id", "month", "ingredient"]
    counted = F.count(F.lit(1)).alias("n")
    each = exposed.groupBy(*keys).agg(counted)
    together = exposed.drop("ingredient").distinct().groupBy("person_id", "site_id", "month").agg(counted)
    both = each.unionByName(together, allowMissingColumns=True)
    sets = [["person_id", "ingredient", *more] for more in (["site_id", "month"], ["site_id"], ["month"], [])]
    per_person = both.groupingSets(sets, *keys).agg(F.sum("n").alias("n"), F.grouping_id().alias("level"))
    return (
        per_person.groupBy("level", "site_id", "month", "ingredient")
        .agg(F.sum("n").alias("n_records"), F.count(F.lit(1)).alias("n_persons"))
        .select("site_id", "month", F.col("ingredient").alias("ingredient_concept_id"), "n_records", "n_persons")
    )


def observation_periods(records: DataFrame) -> DataFrame:
    """Per person, the first and the last day on which a current record starts.

    Given its own result it returns that, so a job that needs the periods twice can write them once.
    """
    if "seen_from" in records.columns:
        return records
    current = current_records(records.select("record_id", "loaded_at", "person_id", "start_date"))
    return current.groupBy("person_id").agg(F.min("start_date").alias("seen_from"), F.max("start_date").alias("seen_to"))


def new_user_cohorts(eras: DataFrame, records: DataFrame, days_before: int = 365) -> DataFrame:
    """Per ingredient, the persons whose first era of it starts at least ``days_before`` days
    after their earliest current record of any kind.  ``records`` may be given as their
    :func:`observation_periods`."""
    # all of a person's eras go to one place, where they also meet the person's earliest record
    known = eras.where(F.col("person_id").isNotNull()).repartition("person_id")
    first = known.groupBy("person_id", "drug_concept_id").agg(F.min(F.struct("drug_era_start_date", "drug_era_end_date")).alias("era"))
    seen = observation_periods(records).select("person_id", "seen_from")
    start = F.col("era.drug_era_start_date")
    return (
        first.join(seen, "person_id")
        .where(F.datediff(start, "seen_from") >= days_before)
        .select(
            F.col("drug_concept_id").alias("cohort_definition_id"),
            F.col("person_id").alias("subject_id"),
            start.alias("cohort_start_date"),
            F.col("era.drug_era_end_date").alias("cohort_end_date"),
        )
    )


def persistence_curves(cohorts: DataFrame, records: DataFrame, quiet_days: int = 30) -> DataFrame:
    """Kaplan-Meier estimate of how long new users of an ingredient go on taking it.

    A person stops at the end of the era if the data go on for ``quiet_days`` after it; else it
    is not known when they stop.  Persons are counted per ingredient and number of days first,
    so the running totals see one row for each.  ``records`` may be given as their
    :func:`observation_periods`.
    """
    last_day = observation_periods(records).agg(F.max("seen_to")).scalar()
    days = F.datediff("cohort_end_date", "cohort_start_date") + 1
    stops = (F.datediff(last_day, F.col("cohort_end_date")) >= quiet_days).cast("long")
    counted = cohorts.groupBy(F.col("cohort_definition_id").alias("ingredient_concept_id"), days.alias("days")).agg(
        F.count(F.lit(1)).alias("n"), F.sum(stops).alias("n_stopped")
    )
    of_ingredient = Window.partitionBy("ingredient_concept_id")
    at_risk = counted.withColumn("n_at_risk", F.sum("n").over(of_ingredient.orderBy(F.desc("days"))))
    still = F.product(1 - F.col("n_stopped") / F.col("n_at_risk")).over(of_ingredient.orderBy("days"))
    return (
        at_risk.withColumn("share_still_taking", still)
        .where("n_stopped > 0")
        .select("ingredient_concept_id", "days", "n_at_risk", "n_stopped", "share_still_taking")
    )


def frequent_sequences(eras: DataFrame, least_persons: int = 10, least_share: float = 0.02) -> DataFrame:
    """Orders in which many persons start ingredients, each on a later day than the one before.

    Frequent sequences grow by one ingredient at a time: a sequence can only be frequent if it
    is so without its last ingredient, and if its last two are a frequent pair.  Each round
    keeps where every person stands in every frequent sequence, and is written before the next.
    """
    starts = eras.groupBy("person_id", F.col("drug_concept_id").alias("next")).agg(F.min("drug_era_start_date").alias("start"))
    starts = materialize(starts, "ingredient_starts")
    persons = starts.select("person_id").distinct().count()
    # the share as a fraction of whole numbers, so that no rounding decides
    enough = (F.col("n_persons") >= least_persons) & (F.col("n_persons") * 10_000 >= round(least_share * 10_000) * persons)

    # each usual ingredient takes its share of all persons, so there are few, and the starts stay where they are
    usual = starts.groupBy("next").agg(F.count(F.lit(1)).alias("n_persons")).where(enough).select("next")
    starts = materialize(starts.join(F.broadcast(usual), "next", "left_semi"), "frequent_starts")
    reached = starts.select("person_id", F.array("next").alias("ingredients"), F.col("start").alias("reached"))
    pairs, found = None, []
    while True:
        longer = reached.join(starts, "person_id").where(F.col("start") > F.col("reached"))
        longer = longer.withColumn("last", F.element_at("ingredients", -1))
        if pairs is not None:
            longer = longer.join(pairs, ["last", "next"], "left_semi")
        longer = longer.select("person_id", F.concat("ingredients", F.array("next")).alias("ingredients"), F.col("start").alias("reached"))
        longer = materialize(longer, "grown_sequences")
        counts = materialize(longer.groupBy("ingredients").agg(F.count(F.lit(1)).alias("n_persons")).where(enough), "frequent_sequences")
        found.append(counts)
        if counts.isEmpty():
            break
        if pairs is None:
            pairs = counts.select(F.col("ingredients")[0].alias("last"), F.col("ingredients")[1].alias("next"))
        reached = longer.join(counts, "ingredients", "left_semi")
    every = found[0]
    for counts in found[1:]:
        every = every.unionByName(counts)
    return every.select("ingredients", "n_persons", (F.col("n_persons") / F.lit(persons)).alias("share_persons"))
