"""Scan tables column by column before they are loaded."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

LONG_TEXT = 100


def _comparable(column: Column, kind: T.DataType) -> Column:
    """A text that is the same for equal values only.  Long texts are replaced by a hash, so that
    they needn't be moved to be counted."""
    if isinstance(kind, T.StringType):
        length = F.char_length(column)
        return F.when(length <= LONG_TEXT, F.concat(F.lit("="), column)).otherwise(F.concat(length.cast("string"), F.lit(":"), F.sha2(column, 256)))
    if isinstance(kind, (T.FloatType, T.DoubleType)):
        return (column + F.lit(0.0)).cast("string")  # -0.0 becomes 0.0
    if isinstance(kind, T.TimestampType):
        return F.unix_micros(column).cast("string")
    return column.cast("string")


def scan_columns(table: DataFrame, name: str) -> DataFrame:
    """Per column of ``table``: rows, NULL and blank ones, distinct values, the rows with the most
    frequent value, and the longest text.

    Equal values of a column are counted within each task first, so neither a column of one value
    nor one of many overfills a task.  A table without rows gives a row of zeros per column.
    """
    cells, names = [], []
    for field in table.schema.fields:
        column = F.col(f"`{field.name}`")
        is_text = isinstance(field.dataType, T.StringType)
        blank = F.coalesce(F.btrim(column, F.lit(" \t")) == "", F.lit(False)) if is_text else F.lit(False)
        length = F.char_length(column) if is_text else F.lit(None).cast("int")
        names.append(field.name)
        cells.append(F.struct(F.lit(field.name).alias("column_name"), _comparable(column, field.dataType).alias("value"), blank.alias("blank"), length.alias("length")))
    counted = (
        table.select(F.explode(F.array(*cells)).alias("cell"))
        .groupBy("cell.column_name", "cell.value", "cell.blank", "cell.length")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    columns = table.sparkSession.createDataFrame([(name, 0) for name in names], "column_name string, n long")
    rows = counted.unionByName(columns, allowMissingColumns=True)

    def total(condition: Column) -> Column:
        return F.sum(F.when(condition, F.col("n")).otherwise(0))

    has_value = F.col("value").isNotNull()
    return rows.groupBy(F.lit(name).alias("table_name"), "column_name").agg(
        F.sum("n").alias("n_rows"),
        total(~has_value).alias("n_null"),
        total(F.col("blank")).alias("n_blank"),
        F.count("value").alias("n_distinct"),
        F.coalesce(F.max(F.when(has_value, F.col("n"))), F.lit(0)).alias("n_most_frequent"),
        F.max("length").alias("max_length"),
    )
