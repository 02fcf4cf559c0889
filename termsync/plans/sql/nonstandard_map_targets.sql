-- Map rows whose existing target is not a valid standard concept.
SELECT m.source_vocabulary_id, m.source_code, m.target_concept_id, c.standard_concept, c.invalid_reason,
       count(*)::BIGINT AS n_rows
FROM source_to_concept_map m JOIN concept c ON c.concept_id = m.target_concept_id
WHERE m.target_concept_id <> 0 AND (c.standard_concept IS DISTINCT FROM 'S' OR c.invalid_reason IS NOT NULL)
GROUP BY 1, 2, 3, 4, 5
