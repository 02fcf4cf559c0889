-- Local codes with two or more distinct targets.
SELECT source_vocabulary_id, source_code, count(DISTINCT target_concept_id)::BIGINT AS n_targets,
       list_sort(list(DISTINCT target_concept_id) FILTER (WHERE target_concept_id IS NOT NULL)) AS targets
FROM source_to_concept_map GROUP BY 1, 2 HAVING count(DISTINCT target_concept_id) >= 2
