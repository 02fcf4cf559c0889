-- Rows, codes and resolved share per map vocabulary.
WITH resolved_map AS (SELECT m.*, coalesce(m.target_concept_id <> 0 AND m.target_concept_id IN (SELECT concept_id FROM concept), false) AS resolved FROM source_to_concept_map m)
SELECT source_vocabulary_id, count(*)::BIGINT AS map_rows, count(DISTINCT source_code)::BIGINT AS distinct_codes,
       count(*) FILTER (WHERE resolved)::BIGINT AS resolved_rows,
       (count(*) FILTER (WHERE resolved))::DOUBLE / count(*) AS share_resolved
FROM resolved_map GROUP BY 1
