"""Find the day on which what a site sends changed."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from termsync.functions.time import utc_date
from termsync.operators.ndc import normalize_ndc, with_match_flag
from termsync.operators.records import current_records


def site_match_rate_shifts(records: DataFrame, concept: DataFrame, least_days: int = 30) -> DataFrame:
    """Per site, the day that parts its records into two spans whose match rates differ most.

    Every day with records is tried, if both spans have records on ``least_days`` days.  The
    difference is measured by the chi-square statistic of the four counts; the earliest of equal
    days wins.  Records are counted per site and day first, so running totals see one row a day.
    """
    current = current_records(records.select("record_id", "loaded_at", "site_id", "recorded_at", "drug_source_value"))
    per_code = normalize_ndc(current).groupBy("site_id", utc_date(F.col("recorded_at")).alias("day"), "ndc_key").agg(F.count(F.lit(1)).alias("n"))
    daily = with_match_flag(per_code, concept).groupBy("site_id", "day").agg(
        F.sum("n").alias("n"), F.sum(F.when(F.col("matched"), F.col("n")).otherwise(0)).alias("m")
    )
    site = Window.partitionBy("site_id")
    before = site.orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    splits = daily.select(
        "site_id",
        "day",
        F.sum("n").over(before).cast("double").alias("n1"),
        F.sum("m").over(before).cast("double").alias("m1"),
        F.sum("n").over(site).cast("double").alias("n"),
        F.sum("m").over(site).cast("double").alias("m"),
        F.count(F.lit(1)).over(before).alias("days_before"),
        F.count(F.lit(1)).over(site).alias("days"),
    )
    splits = splits.where((F.col("days_before") >= least_days) & (F.col("days") - F.col("days_before") >= least_days) & (F.col("m") > 0) & (F.col("m") < F.col("n")))
    splits = splits.withColumns({"n2": F.col("n") - F.col("n1"), "m2": F.col("m") - F.col("m1")})
    difference = F.col("m1") * F.col("n2") - F.col("m2") * F.col("n1")
    chi_square = F.col("n") * difference * difference / (F.col("n1") * F.col("n2") * F.col("m") * (F.col("n") - F.col("m")))
    best = F.row_number().over(site.orderBy(F.desc("chi_square"), "day"))
    return (
        splits.withColumn("chi_square", chi_square)
        .where("chi_square > 0")
        .withColumn("rank", best)
        .where("rank = 1")
        .select(
            "site_id",
            F.col("day").alias("shift_day"),
            (F.col("m1") / F.col("n1")).alias("rate_before"),
            (F.col("m2") / F.col("n2")).alias("rate_after"),
            "chi_square",
        )
    )
