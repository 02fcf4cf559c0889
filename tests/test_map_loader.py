"""Loading delivered map files: typed files load unchanged, text files quarantine rows
that do not fit the declared schema."""

from __future__ import annotations

import os
import tempfile

from termsync.schemas import SOURCE_TO_CONCEPT_MAP
from termsync.sources.map_loader import load_map_files
from termsync.sources.tables import Tables

HEADER = (
    "source_code,source_concept_id,source_vocabulary_id,source_code_description,target_concept_id,"
    "target_vocabulary_id,valid_start_date,valid_end_date,invalid_reason"
)
# Made-up map lines: two good rows (one with blanks and odd case kept as is), a
# non-numeric target, a bad date, and a line with too few fields.
LINES = [
    "A1,0,CH_LAB,Glucose  serum,1001,STD,2020-01-01,2099-12-31,",
    "a1 ,0,CH_lab,,1002,STD,2020-01-01,2099-12-31,",
    "B2,0,CH_LAB,Sodium,not-a-number,STD,2020-01-01,2099-12-31,",
    "C3,0,CH_LAB,Potassium,1003,STD,2020-13-45,2099-12-31,",
    "D4,0,CH_LAB",
]


def test_csv_rows_that_do_not_fit_go_to_quarantine(spark):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    path = os.path.join(folder, "map.csv")
    with open(path, "w") as fh:
        fh.write("\n".join([HEADER, *LINES]) + "\n")
    loaded = load_map_files(spark, path, fmt="csv", options={"ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"})
    assert loaded.table.schema == SOURCE_TO_CONCEPT_MAP
    good = sorted((r["source_code"], r["source_vocabulary_id"], r["source_code_description"], r["target_concept_id"]) for r in loaded.table.collect())
    assert good == [("A1", "CH_LAB", "Glucose  serum", 1001), ("a1 ", "CH_lab", None, 1002)]
    reasons = {r["source_code"]: r["reason"] for r in loaded.quarantine.collect()}
    assert set(reasons) == {"B2", "C3", "D4"}
    assert "target_concept_id" in reasons["B2"]
    assert "valid_start_date" in reasons["C3"]
    assert "malformed" in reasons["D4"]


def test_typed_files_load_unchanged(spark, sf001):
    path = Tables(spark, sf001).path("source_to_concept_map")
    loaded = load_map_files(spark, path)
    original = spark.read.parquet(path)
    assert loaded.table.exceptAll(original).isEmpty() and original.exceptAll(loaded.table).isEmpty()
    assert loaded.quarantine.isEmpty()
