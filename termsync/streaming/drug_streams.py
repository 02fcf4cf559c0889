"""Streaming versions of the drug-feed jobs.

The feed arrives as Parquet files in a landing folder; files are taken in arrival
order.  Every query keeps a checkpoint folder, so a restart resumes after the last
committed micro-batch without losing or repeating rows.  Static tables (the concept
table) are joined to each micro-batch.
"""

from __future__ import annotations

import contextlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql import types as T

from termsync.functions.time import utc_date
from termsync.operators import ndc as N
from termsync.operators.drug_reports import site_counts
from termsync.operators.records import current_records
from termsync.schemas import DRUG_RECORD_COLUMNS, DRUG_RECORDS
from termsync.streaming.upsert_log import TotalsLog, UpsertLog

_MAPPED_COLUMNS = [*DRUG_RECORD_COLUMNS, "ndc_layout", "ndc_542", "ndc_key", "drug_concept_id"]


def _maybe_compact(table: UpsertLog, schema, epoch_id: int, every: int | None) -> None:
    if every and epoch_id > 0 and epoch_id % every == 0:
        table.compact(schema, epoch_id)


def read_drug_record_stream(
    spark: SparkSession, landing_dir: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Stream of drug records from Parquet files delivered to ``landing_dir``."""
    reader = spark.readStream.schema(DRUG_RECORDS)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    return reader.parquet(landing_dir)


def _start(writer, available_now: bool) -> StreamingQuery:
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


@contextlib.contextmanager
def _only_batches_with_rows(spark: SparkSession):
    """Streams started inside the block run no extra micro-batch just to release old state; the
    next one with rows does that.  Having one stateful step, they also judge late rows by the
    newest watermark, not by the one before it, as if the extra micro-batch had run."""
    names = ["spark.sql.streaming.noDataMicroBatches.enabled", "spark.sql.streaming.statefulOperator.allowMultiple"]
    before = {name: spark.conf.get(name) for name in names}
    try:
        for name in names:
            spark.conf.set(name, "false")
        yield
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)


def stream_map_drug_records(
    records: DataFrame, concept: DataFrame, out_dir: str, checkpoint_dir: str, available_now: bool = True
) -> StreamingQuery:
    """Append every record with its drug-code mapping to a Parquet table.

    Each micro-batch is mapped as a batch job, so the code lookup is salted against a
    code held by a large share of the batch (see :mod:`termsync.operators.skew`), and
    written to its own ``epoch=<n>`` folder of ``out_dir``.  A micro-batch replayed
    after a restart rewrites its folder, so every input row appears exactly once.
    Read the table with :func:`read_mapped_drug_records`.
    """

    def write(batch: DataFrame, epoch_id: int) -> None:
        mapped = N.match_ndc(batch, concept).select(*_MAPPED_COLUMNS)
        mapped.write.mode("overwrite").parquet(f"{out_dir.rstrip('/')}/epoch={int(epoch_id):012d}")

    writer = records.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint_dir)
    return _start(writer, available_now)


def read_mapped_drug_records(spark: SparkSession, out_dir: str) -> DataFrame:
    """The records written by :func:`stream_map_drug_records`."""
    return spark.read.parquet(out_dir).select(*_MAPPED_COLUMNS)


def stream_dedup_drug_records(
    records: DataFrame, target_root: str, checkpoint_dir: str, compact_every: int | None = 20, available_now: bool = True
) -> StreamingQuery:
    """Keep a table that holds each distinct row once.

    Rows equal in ``record_id`` and ``loaded_at`` are copies, so each micro-batch is merged
    into an upsert table keyed by these two.  Nothing is forgotten: a file that is delivered
    late, however late, loses no row and repeats none.  Read the table with
    :func:`read_distinct_records`.
    """
    table = distinct_records_table(records.sparkSession, target_root)

    def write(batch: DataFrame, epoch_id: int) -> None:
        table.write_batch(batch.select(*DRUG_RECORD_COLUMNS).dropDuplicates(["record_id", "loaded_at"]), epoch_id)
        _maybe_compact(table, DRUG_RECORDS, epoch_id, compact_every)

    writer = records.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint_dir)
    return _start(writer, available_now)


def distinct_records_table(spark: SparkSession, root: str) -> UpsertLog:
    """The upsert table holding each distinct row of the feed."""
    return UpsertLog(spark, root, ["record_id", "loaded_at"])


def read_distinct_records(spark: SparkSession, root: str) -> DataFrame:
    """The rows written by :func:`stream_dedup_drug_records`."""
    return distinct_records_table(spark, root).read(DRUG_RECORDS)


def latest_versions_table(spark: SparkSession, root: str) -> UpsertLog:
    """The upsert table holding the latest version of each drug record."""
    return UpsertLog(spark, root, ["record_id"], [F.col("loaded_at").desc()])


def stream_latest_drug_versions(
    records: DataFrame,
    target_root: str,
    checkpoint_dir: str,
    available_now: bool = True,
    compact_every: int | None = 20,
) -> StreamingQuery:
    """Keep the latest version of each record id up to date from the stream.

    Each micro-batch is reduced to its newest row per record id and merged into the
    target by record id: a row replaces the stored one when its ``loaded_at`` is
    later.  Read the table with :func:`read_latest_versions`.  Every ``compact_every``
    epochs the table is compacted, so reads do not grow with the number of batches.
    """
    spark = records.sparkSession
    table = latest_versions_table(spark, target_root)

    def merge(batch: DataFrame, epoch_id: int) -> None:
        table.write_batch(current_records(batch.select(*DRUG_RECORD_COLUMNS)), epoch_id)
        _maybe_compact(table, DRUG_RECORDS, epoch_id, compact_every)

    writer = records.writeStream.foreachBatch(merge).option("checkpointLocation", checkpoint_dir)
    return _start(writer, available_now)


def read_latest_versions(spark: SparkSession, target_root: str) -> DataFrame:
    """Read the latest version of each drug record from a streaming target."""
    return latest_versions_table(spark, target_root).read(DRUG_RECORDS).select(*DRUG_RECORD_COLUMNS)


_DAILY_SCHEMA = T.StructType(
    [
        T.StructField("day", T.DateType()),
        T.StructField("drug_concept_id", T.LongType()),
        T.StructField("n_records", T.LongType()),
    ]
)


def stream_daily_drug_counts(
    records: DataFrame,
    concept: DataFrame,
    target_root: str,
    checkpoint_dir: str,
    allowed_lateness: str = "7 days",
    available_now: bool = True,
    compact_every: int | None = 20,
) -> StreamingQuery:
    """Daily record counts per drug-code concept by event time.

    The watermark trails the newest ``recorded_at`` seen by ``allowed_lateness``;
    rows later than that may be dropped, and the next micro-batch releases the state of
    days older than the watermark.  The stream counts rows per (day, drug code) without any
    join; each micro-batch then maps its updated counts, which are few, to the
    concepts of their codes (a concept's records are exactly those whose code is the
    concept's code) and upserts them by (day, concept).  Read the table with
    :func:`read_daily_drug_counts`.
    """
    spark = records.sparkSession
    table = UpsertLog(spark, target_root, ["day", "drug_concept_id"])
    # invalid codes are counted too, as one key a day: to leave them out here would read every code twice
    keyed = N.normalize_ndc(records.select("drug_source_value", "recorded_at").withWatermark("recorded_at", allowed_lateness))
    counts = keyed.groupBy(F.window("recorded_at", "1 day"), "ndc_key").agg(F.count(F.lit(1)).alias("n_records"))

    def merge(batch: DataFrame, epoch_id: int) -> None:
        per_code = batch.select(utc_date(F.col("window.start")).alias("day"), "ndc_key", "n_records")
        rows = per_code.join(N.ndc_concepts(concept), "ndc_key").select(
            "day", "drug_concept_id", F.col("n_records").cast("bigint")
        )
        table.write_batch(rows, epoch_id)
        _maybe_compact(table, _DAILY_SCHEMA, epoch_id, compact_every)

    writer = counts.writeStream.outputMode("update").foreachBatch(merge).option("checkpointLocation", checkpoint_dir)
    with _only_batches_with_rows(spark):
        return _start(writer, available_now)


def read_daily_drug_counts(spark: SparkSession, target_root: str) -> DataFrame:
    """Read the daily counts kept up to date by :func:`stream_daily_drug_counts`."""
    schema = _DAILY_SCHEMA
    return UpsertLog(spark, target_root, ["day", "drug_concept_id"]).read(schema)


_SITE_CODE_SCHEMA = T.StructType(
    [
        T.StructField("site_id", T.StringType()),
        T.StructField("ndc_layout", T.StringType()),
        T.StructField("ndc_key", T.StringType()),
        T.StructField("_n", T.LongType()),
    ]
)


def _site_code_table(spark: SparkSession, root: str) -> TotalsLog:
    return TotalsLog(spark, root, ["site_id", "ndc_layout", "ndc_key"], ["_n"])


def stream_site_match_rate(
    records: DataFrame,
    target_root: str,
    checkpoint_dir: str,
    available_now: bool = True,
    compact_every: int | None = 20,
) -> StreamingQuery:
    """Running per-site counts of malformed, unmatched and matched codes.

    Each micro-batch counts its own rows per (site, layout, drug code) and adds them to
    the table, so nothing is kept in memory between micro-batches, and a replayed one
    rewrites its own counts.  Reading flags each code as matched or not and folds the
    counts per site, see :func:`read_site_match_rate`, which takes the concept table.
    """
    table = _site_code_table(records.sparkSession, target_root)

    def add(batch: DataFrame, epoch_id: int) -> None:
        # a code is sent again and again, so it is read once per site and spelling
        spelled = batch.groupBy("site_id", "drug_source_value").agg(F.count(F.lit(1)).alias("_n"))
        table.write_batch(N.normalize_ndc(spelled).select("site_id", "ndc_layout", "ndc_key", "_n"), epoch_id)
        _maybe_compact(table, _SITE_CODE_SCHEMA, epoch_id, compact_every)

    writer = records.writeStream.foreachBatch(add).option("checkpointLocation", checkpoint_dir)
    return _start(writer, available_now)


def read_site_match_rate(spark: SparkSession, target_root: str, concept: DataFrame) -> DataFrame:
    """Per-site totals of the streamed records, from the running per-code counts."""
    per_code = _site_code_table(spark, target_root).read(_SITE_CODE_SCHEMA)
    return site_counts(N.with_match_flag(per_code, concept))
