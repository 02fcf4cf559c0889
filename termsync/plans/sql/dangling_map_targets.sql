-- Map rows whose target is not a concept id.
SELECT source_vocabulary_id, source_code, target_concept_id, count(*)::BIGINT AS n_rows
FROM source_to_concept_map m
WHERE target_concept_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM concept c WHERE c.concept_id = m.target_concept_id)
GROUP BY 1, 2, 3
