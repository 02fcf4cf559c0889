"""Streaming validation of contributed mappings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from termsync.operators.submissions import validate_mappings
from termsync.schemas import MAPPING_SUBMISSIONS

_VALIDATED_COLUMNS = ["submission_id", "source_value", "target_concept_id", "status"]


def read_submission_stream(
    spark: SparkSession, landing_dir: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Stream of contributed mappings from Parquet files delivered to ``landing_dir``."""
    reader = spark.readStream.schema(MAPPING_SUBMISSIONS)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    return reader.parquet(landing_dir)


def stream_validate_submissions(
    submissions: DataFrame, concept: DataFrame, out_dir: str, checkpoint_dir: str, available_now: bool = True
) -> StreamingQuery:
    """Append each submission with its status.

    Each micro-batch is validated as a batch job, so adaptive execution can handle a
    target id that many submissions share, and written to its own ``epoch=<n>``
    folder of ``out_dir``.  A micro-batch replayed after a restart rewrites its
    folder, so every submission appears exactly once.  Read the table with
    :func:`read_validated_submissions`.
    """

    def write(batch: DataFrame, epoch_id: int) -> None:
        validate_mappings(batch, concept).write.mode("overwrite").parquet(
            f"{out_dir.rstrip('/')}/epoch={int(epoch_id):012d}"
        )

    writer = submissions.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint_dir)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def read_validated_submissions(spark: SparkSession, out_dir: str) -> DataFrame:
    """The submissions written by :func:`stream_validate_submissions`."""
    return spark.read.parquet(out_dir).select(*_VALIDATED_COLUMNS)
