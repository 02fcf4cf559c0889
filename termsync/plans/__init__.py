"""Jobs: read a folder of tables, run operators, and return (or write) the result.

Every job takes ``(spark, tables_dir)``, where ``tables_dir`` holds one Parquet dataset
per table (``concept.parquet``, ``source_to_concept_map.parquet``, ...).  Jobs that
write use a fresh folder below the session's shared checkpoint folder.
"""
