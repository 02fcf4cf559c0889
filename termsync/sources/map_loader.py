"""Load a delivered source-to-concept map with its declared nine-column schema.

Typed formats (Parquet, ORC) are read as they are stored, text formats (CSV, JSON) with
every column as text.  Columns that don't have their declared type are converted one by one
with ``try_cast``, dates only from ``yyyy-MM-dd``; a row whose value cannot be read as its column's type, or whose line
cannot be parsed at all, goes to the quarantine with the reason instead of the table.
Repeated rows, NULLs, blanks and case are kept as they are.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from termsync.schemas import SOURCE_TO_CONCEPT_MAP

_CORRUPT = "_corrupt_record"
QUARANTINE_SCHEMA = T.StructType(
    [T.StructField(f.name, T.StringType()) for f in SOURCE_TO_CONCEPT_MAP.fields]
    + [T.StructField("reason", T.StringType())]
)


@dataclass
class LoadedMap:
    table: DataFrame
    quarantine: DataFrame


def load_map_files(
    spark: SparkSession, path: str, fmt: str = "parquet", options: dict[str, str] | None = None
) -> LoadedMap:
    """Read map files at ``path`` and split rows that fit the schema from the rest."""
    options = dict(options or {})
    declared = SOURCE_TO_CONCEPT_MAP
    if fmt in ("parquet", "orc"):
        stored = spark.read.options(**options).format(fmt).load(path).select(*declared.fieldNames())
        if [f.dataType for f in stored.schema] == [f.dataType for f in declared]:
            table = spark.read.schema(declared).options(**options).format(fmt).load(path)
            return LoadedMap(table, spark.createDataFrame([], QUARANTINE_SCHEMA))
        as_text = [F.col(name).cast("string").alias(name) for name in declared.fieldNames()]
        return _split(stored.select(*as_text, F.lit(None).cast("string").alias(_CORRUPT)))

    as_text = T.StructType(
        [T.StructField(f.name, T.StringType()) for f in declared.fields] + [T.StructField(_CORRUPT, T.StringType())]
    )
    options.setdefault("mode", "PERMISSIVE")
    options["columnNameOfCorruptRecord"] = _CORRUPT
    if fmt == "csv":
        options.setdefault("header", "true")
        # a value that no file holds: only then a quoted empty value stays an empty text
        options.setdefault("nullValue", "\u0000")
    return _split(spark.read.schema(as_text).options(**options).format(fmt).load(path))


def _split(raw: DataFrame) -> LoadedMap:
    """Convert text columns to their declared types and set apart the rows that don't fit."""
    declared = SOURCE_TO_CONCEPT_MAP
    typed, problems = [], []
    for field in declared.fields:
        text = F.col(field.name)
        if isinstance(field.dataType, T.StringType):
            typed.append(text.alias(field.name))
            continue
        value = text.try_cast(field.dataType)
        if isinstance(field.dataType, T.DateType):
            value = F.when(text.rlike(r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}\z"), value)
        typed.append(value.alias(field.name))
        problems.append(
            F.when(text.isNotNull() & value.isNull(), F.lit(f"{field.name}: not a {field.dataType.simpleString()}"))
        )
    problems.insert(0, F.when(F.col(_CORRUPT).isNotNull(), F.lit("malformed record")))
    checked = raw.select(*[F.col(f.name).alias("_raw_" + f.name) for f in declared.fields], *typed,
                         F.concat_ws("; ", *problems).alias("reason"))
    bad = F.col("reason") != F.lit("")
    table = checked.where(~bad).select(*declared.fieldNames())
    quarantine = checked.where(bad).select(
        *[F.col("_raw_" + f.name).alias(f.name) for f in declared.fields], "reason"
    )
    return LoadedMap(table, quarantine)


def write_loaded_map(loaded: LoadedMap, out_dir: str) -> str:
    """Write the map table to ``out_dir/source_to_concept_map`` and the quarantine
    beside it; returns the table's path."""
    table_path = f"{out_dir.rstrip('/')}/source_to_concept_map"
    loaded.quarantine.write.mode("errorifexists").parquet(f"{out_dir.rstrip('/')}/source_to_concept_map_quarantine")
    loaded.table.write.mode("errorifexists").parquet(table_path)
    return table_path
