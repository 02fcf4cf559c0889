"""Declared schemas of the warehouse tables, in column order."""

from __future__ import annotations

from pyspark.sql import types as T

VOCABULARY = T.StructType(
    [
        T.StructField("vocabulary_id", T.StringType()),
        T.StructField("vocabulary_name", T.StringType()),
        T.StructField("vocabulary_reference", T.StringType()),
        T.StructField("vocabulary_version", T.StringType()),
        T.StructField("vocabulary_concept_id", T.LongType()),
    ]
)

CONCEPT = T.StructType(
    [
        T.StructField("concept_id", T.LongType()),
        T.StructField("concept_name", T.StringType()),
        T.StructField("domain_id", T.StringType()),
        T.StructField("vocabulary_id", T.StringType()),
        T.StructField("concept_class_id", T.StringType()),
        T.StructField("standard_concept", T.StringType()),
        T.StructField("concept_code", T.StringType()),
        T.StructField("valid_start_date", T.DateType()),
        T.StructField("valid_end_date", T.DateType()),
        T.StructField("invalid_reason", T.StringType()),
    ]
)

CONCEPT_RELATIONSHIP = T.StructType(
    [
        T.StructField("concept_id_1", T.LongType()),
        T.StructField("concept_id_2", T.LongType()),
        T.StructField("relationship_id", T.StringType()),
        T.StructField("valid_start_date", T.DateType()),
        T.StructField("valid_end_date", T.DateType()),
        T.StructField("invalid_reason", T.StringType()),
    ]
)

SOURCE_TO_CONCEPT_MAP = T.StructType(
    [
        T.StructField("source_code", T.StringType()),
        T.StructField("source_concept_id", T.LongType()),
        T.StructField("source_vocabulary_id", T.StringType()),
        T.StructField("source_code_description", T.StringType()),
        T.StructField("target_concept_id", T.LongType()),
        T.StructField("target_vocabulary_id", T.StringType()),
        T.StructField("valid_start_date", T.DateType()),
        T.StructField("valid_end_date", T.DateType()),
        T.StructField("invalid_reason", T.StringType()),
    ]
)

DRUG_RECORDS = T.StructType(
    [
        T.StructField("record_id", T.LongType()),
        T.StructField("person_id", T.LongType()),
        T.StructField("drug_source_value", T.StringType()),
        T.StructField("local_code", T.StringType()),
        T.StructField("local_vocabulary_id", T.StringType()),
        T.StructField("drug_source_name", T.StringType()),
        T.StructField("start_date", T.DateType()),
        T.StructField("days_supply", T.IntegerType()),
        T.StructField("quantity", T.DoubleType()),
        T.StructField("site_id", T.StringType()),
        T.StructField("recorded_at", T.TimestampType()),
        T.StructField("loaded_at", T.TimestampType()),
    ]
)

MAPPING_SUBMISSIONS = T.StructType(
    [
        T.StructField("submission_id", T.LongType()),
        T.StructField("contributor", T.StringType()),
        T.StructField("source_value", T.StringType()),
        T.StructField("source_vocabulary_id", T.StringType()),
        T.StructField("source_description", T.StringType()),
        T.StructField("target_concept_id", T.LongType()),
        T.StructField("submitted_at", T.TimestampType()),
        T.StructField("comment", T.StringType()),
    ]
)

TABLES = {
    "vocabulary": VOCABULARY,
    "concept": CONCEPT,
    "concept_relationship": CONCEPT_RELATIONSHIP,
    "source_to_concept_map": SOURCE_TO_CONCEPT_MAP,
    "drug_records": DRUG_RECORDS,
    "mapping_submissions": MAPPING_SUBMISSIONS,
}

CONCEPT_COLUMNS = CONCEPT.fieldNames()
RELATIONSHIP_COLUMNS = CONCEPT_RELATIONSHIP.fieldNames()
VOCABULARY_COLUMNS = VOCABULARY.fieldNames()
MAP_COLUMNS = SOURCE_TO_CONCEPT_MAP.fieldNames()
DRUG_RECORD_COLUMNS = DRUG_RECORDS.fieldNames()
