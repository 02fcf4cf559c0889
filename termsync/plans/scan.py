"""Check delivered tables before they are loaded."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from termsync.operators.scan_report import scan_columns
from termsync.schemas import TABLES
from termsync.sources.tables import Tables


def source_scan_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How full each column of each table is, how many values it has, and how often the most
    frequent one occurs."""
    tables = Tables(spark, tables_dir)
    return reduce(DataFrame.unionByName, [scan_columns(tables.read(name), name) for name in TABLES])
