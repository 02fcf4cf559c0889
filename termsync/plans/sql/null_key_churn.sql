-- Map codes with a NULL in their natural key and an existing target.
SELECT source_vocabulary_id, source_code, count(*)::BIGINT AS n_rows
FROM source_to_concept_map
WHERE (source_code_description IS NULL OR source_vocabulary_id IS NULL OR source_code IS NULL)
  AND target_concept_id IN (SELECT concept_id FROM concept)
GROUP BY 1, 2
