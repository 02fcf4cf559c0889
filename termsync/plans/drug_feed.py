"""Jobs over the drug feed: drug-code mapping, versions, and feed reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from termsync.config import SyncConfig
from termsync.operators import approx as A
from termsync.operators import drug_reports as D
from termsync.operators import ndc as N
from termsync.operators import records as RC
from termsync.operators import local_codes as L
from termsync.operators import site_shifts
from termsync.operators.exposures import drug_exposures
from termsync.operators.map_quality import current_map_rows
from termsync.schemas import DRUG_RECORD_COLUMNS
from termsync.sources.tables import Tables
from termsync.sources.workspace import new_work_dir


def normalize_ndc(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Layout, 5-4-2 form and match key of every drug record's raw code."""
    records = Tables(spark, tables_dir).drug_records.select("record_id", "drug_source_value")
    return N.normalize_ndc(records)


def match_ndc(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every drug record's normalised code looked up among drug-code concepts; unmatched rows kept."""
    t = Tables(spark, tables_dir)
    return N.match_ndc(t.drug_records.select("record_id", "drug_source_value"), t.concept)


def mapped_drug_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every record with its layout, 5-4-2 form, key and drug-code concept."""
    t = Tables(spark, tables_dir)
    return N.match_ndc(t.drug_records, t.concept).select(
        *DRUG_RECORD_COLUMNS, "ndc_layout", "ndc_542", "ndc_key", "drug_concept_id"
    )


def map_drug_records(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the mapped records as a table and return it as written.

    Invalid and unmatched records are kept with a NULL concept.  The table goes to
    ``out_dir`` or to a fresh folder below the shared folder.
    """
    out_dir = out_dir or new_work_dir(spark, "mapped_drug_records")
    mapped_drug_records(spark, tables_dir).write.mode("errorifexists").parquet(out_dir)
    return spark.read.parquet(out_dir)


def ndc_layout_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows and match rate per way of writing the drug code, to see which senders need fixing."""
    t = Tables(spark, tables_dir)
    return D.ndc_layout_profile(t.drug_records, t.concept)


def ndc_match_rate_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly share of current drug records whose code resolves to a drug-code concept."""
    t = Tables(spark, tables_dir)
    return D.ndc_match_rate_by_month(t.drug_records, t.concept)


def unmatched_ndc_top_codes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 100 most frequent well-formed codes without a concept: the vocabulary team's worklist."""
    t = Tables(spark, tables_dir)
    return D.unmatched_ndc_top_codes(t.drug_records, t.concept)


def drug_records_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The drug feed with exact repeated rows removed."""
    return RC.dedup_records(Tables(spark, tables_dir).drug_records)


def latest_drug_record_versions(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the current-version table (latest load per record id) and return it."""
    out_dir = out_dir or new_work_dir(spark, "latest_drug_record_versions")
    RC.current_records(Tables(spark, tables_dir).drug_records).write.mode("errorifexists").parquet(out_dir)
    return spark.read.parquet(out_dir)


def late_drug_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct drug records that arrived more than a day after their event."""
    return RC.late_records(Tables(spark, tables_dir).drug_records)


def daily_drug_concept_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current records, persons and total quantity per day and drug-code concept."""
    t = Tables(spark, tables_dir)
    return D.daily_drug_concept_counts(t.drug_records, t.concept)


def drug_concept_person_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per drug-code concept: persons, current records and first and last start date."""
    t = Tables(spark, tables_dir)
    return D.drug_concept_person_counts(t.drug_records, t.concept)


def site_match_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per sending site: malformed, unmatched and matched drug records."""
    t = Tables(spark, tables_dir)
    return D.site_match_rate(t.drug_records, t.concept)


def sample_unmatched_for_review(spark: SparkSession, tables_dir: str, seed: int = 42) -> DataFrame:
    """A repeatable random sample of up to 20 unmatched current records per site for manual review."""
    t = Tables(spark, tables_dir)
    return D.sample_unmatched_for_review(t.drug_records, t.concept, seed=seed)


def map_drug_records_to_standard(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every drug record carried to the standard drug concepts its code maps to (0 when none)."""
    t = Tables(spark, tables_dir)
    return D.map_drug_records_to_standard(t.drug_records, t.concept, t.concept_relationship)


def map_local_codes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every drug record's local code mapped through the map to its target concepts."""
    t = Tables(spark, tables_dir)
    return D.map_local_codes(t.drug_records, t.source_to_concept_map)


def unmapped_local_code_frequency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Local codes used by drug records that the map lacks, by records and persons, to prioritise mapping."""
    t = Tables(spark, tables_dir)
    return D.unmapped_local_code_frequency(t.drug_records, t.source_to_concept_map)


def approx_distinct_persons_per_concept(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct persons and exact rows per drug-code concept."""
    t = Tables(spark, tables_dir)
    return A.approx_distinct_persons_per_concept(t.drug_records, t.concept)


def approx_top_ndc_codes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Drug codes holding at least one percent of the well-formed codes of the feed."""
    return A.approx_top_ndc_codes(Tables(spark, tables_dir).drug_records)


def approx_days_supply_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate median and 90th percentile of days supply per drug-code concept."""
    t = Tables(spark, tables_dir)
    return A.approx_days_supply_quantiles(t.drug_records, t.concept)


def drug_exposure_table(spark: SparkSession, tables_dir: str, out_dir: str | None = None, as_of=None) -> DataFrame:
    """Write the drug exposure table that analyses read: current records with their standard
    drug, by drug code or else by the local codes in force on ``as_of`` (default: the run date)."""
    t = Tables(spark, tables_dir)
    out_dir = out_dir or new_work_dir(spark, "drug_exposure")
    in_force = current_map_rows(t.source_to_concept_map, as_of or SyncConfig().resolved_run_date(spark))
    exposures = drug_exposures(t.drug_records, t.concept, t.concept_relationship, in_force)
    numbered = exposures.select(F.monotonically_increasing_id().alias("drug_exposure_id"), "*")
    numbered.write.mode("errorifexists").parquet(out_dir)
    return spark.read.parquet(out_dir)


def map_records_as_of_start(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write each current record with the targets that its local code had on the record's own
    start date, so that old records keep the mapping of their time."""
    t = Tables(spark, tables_dir)
    out_dir = out_dir or new_work_dir(spark, "records_as_of_start")
    L.map_records_as_of_start(t.drug_records, t.source_to_concept_map).write.mode("errorifexists").parquet(out_dir)
    return spark.read.parquet(out_dir)


def misspelled_code_matches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Known codes within two typing errors of the local codes that the map lacks, for review by a mapper."""
    t = Tables(spark, tables_dir)
    return L.misspelled_codes(t.drug_records, t.source_to_concept_map)


def site_match_rate_shifts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per site, the day on which its share of matched drug codes changed most."""
    t = Tables(spark, tables_dir)
    return site_shifts.site_match_rate_shifts(t.drug_records, t.concept)
