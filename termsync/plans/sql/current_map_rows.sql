-- Map rows in force on 2024-09-27.
SELECT * FROM source_to_concept_map
WHERE invalid_reason IS NULL AND valid_start_date <= DATE '2024-09-27' AND DATE '2024-09-27' <= valid_end_date
