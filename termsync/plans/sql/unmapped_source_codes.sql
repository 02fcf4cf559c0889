-- Map codes none of whose rows resolve.
WITH resolved_map AS (SELECT m.*, coalesce(m.target_concept_id <> 0 AND m.target_concept_id IN (SELECT concept_id FROM concept), false) AS resolved FROM source_to_concept_map m)
SELECT source_vocabulary_id, source_code, count(*)::BIGINT AS n_rows
FROM resolved_map GROUP BY 1, 2 HAVING NOT bool_or(resolved)
