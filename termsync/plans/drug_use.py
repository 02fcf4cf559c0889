"""Jobs for drug studies: who takes which ingredients, together, in which order, and for how long."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from termsync.config import SyncConfig
from termsync.operators import drug_use as U
from termsync.operators.ancestors import ingredient_descendants
from termsync.operators.exposures import CODE_COLUMNS, records_with_drugs
from termsync.operators.map_quality import current_map_rows
from termsync.plans.drug_feed import drug_exposure_table
from termsync.plans.hierarchy import drug_era_table
from termsync.sources.tables import Tables
from termsync.sources.workspace import materialize, new_work_dir


def _ingredients(t: Tables) -> DataFrame:
    return materialize(ingredient_descendants(t.concept, t.concept_relationship), "ingredient_descendants")


def concurrent_drug_use(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every pair of ingredients, how many persons take both on one day, and on how many days:
    the basis of interaction studies."""
    return U.concurrent_use(drug_exposure_table(spark, tables_dir), _ingredients(Tables(spark, tables_dir)))


def exposure_totals_cube(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    """Exposed records and persons by site, month and ingredient with all totals, which a site can
    share without any data on single persons."""
    t = Tables(spark, tables_dir)
    in_force = current_map_rows(t.source_to_concept_map, as_of or SyncConfig().resolved_run_date(spark))
    records = t.drug_records.select("record_id", "person_id", "site_id", "start_date", *CODE_COLUMNS)
    return U.exposure_totals(records_with_drugs(records, t.concept, t.concept_relationship, in_force), _ingredients(t))


def new_user_cohort_table(spark: SparkSession, tables_dir: str, out_dir: str | None = None, periods: DataFrame | None = None) -> DataFrame:
    """Write the cohorts that drug studies start from: for every ingredient, the persons who first
    take it after at least a year of earlier records.  ``periods`` are the observation periods of
    the drug records, if they are known already."""
    out_dir = out_dir or new_work_dir(spark, "cohort")
    records = Tables(spark, tables_dir).drug_records if periods is None else periods
    cohorts = U.new_user_cohorts(drug_era_table(spark, tables_dir), records)
    cohorts.write.mode("errorifexists").parquet(out_dir)
    return spark.read.parquet(out_dir)


def drug_persistence_curves(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What share of an ingredient's new users still take it after any number of days."""
    periods = materialize(U.observation_periods(Tables(spark, tables_dir).drug_records), "observation_periods")
    return U.persistence_curves(new_user_cohort_table(spark, tables_dir, periods=periods), periods)


def frequent_drug_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Treatment pathways: the orders in which at least 10 persons, and 2 percent of all, start ingredients."""
    return U.frequent_sequences(drug_era_table(spark, tables_dir))
