"""Read the warehouse tables with their declared schemas.

Tables are read with the schema in :mod:`termsync.schemas`, never an inferred one, so a
file whose columns drift fails loudly instead of changing the meaning of a job.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from termsync import schemas


def read_table(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Read table ``name`` stored as Parquet at ``path`` with its declared schema."""
    return spark.read.schema(schemas.TABLES[name]).parquet(path)


class Tables:
    """The six tables of one warehouse folder.

    ``root`` holds one Parquet dataset per table, named ``<table><suffix>``; the default
    suffix ``.parquet`` fits delivered folders, and ``suffix=""`` fits snapshots written
    by :func:`termsync.sources.snapshots.publish_snapshot`.
    """

    def __init__(self, spark: SparkSession, root: str, suffix: str = ".parquet"):
        self.spark = spark
        self.root = root.rstrip("/")
        self.suffix = suffix

    def path(self, name: str) -> str:
        return f"{self.root}/{name}{self.suffix}"

    def read(self, name: str) -> DataFrame:
        return read_table(self.spark, self.path(name), name)

    @property
    def vocabulary(self) -> DataFrame:
        return self.read("vocabulary")

    @property
    def concept(self) -> DataFrame:
        return self.read("concept")

    @property
    def concept_relationship(self) -> DataFrame:
        return self.read("concept_relationship")

    @property
    def source_to_concept_map(self) -> DataFrame:
        return self.read("source_to_concept_map")

    @property
    def drug_records(self) -> DataFrame:
        return self.read("drug_records")

    @property
    def mapping_submissions(self) -> DataFrame:
        return self.read("mapping_submissions")
