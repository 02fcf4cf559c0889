-- Natural keys held by more than one map row.
SELECT source_code_description, source_vocabulary_id, source_code, count(*)::BIGINT AS n_rows,
       count(DISTINCT target_concept_id)::BIGINT AS n_targets
FROM source_to_concept_map GROUP BY 1, 2, 3 HAVING count(*) > 1
