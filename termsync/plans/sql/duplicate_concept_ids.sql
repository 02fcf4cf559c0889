-- Concept ids held by two or more rows.
SELECT concept_id, count(*)::BIGINT AS n_rows, count(DISTINCT c)::BIGINT AS n_distinct_rows
FROM concept c WHERE concept_id IS NOT NULL GROUP BY 1 HAVING count(*) >= 2
