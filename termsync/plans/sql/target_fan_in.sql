-- The 100 targets with the most distinct local codes.
WITH per_target AS (
  SELECT target_concept_id, count(DISTINCT (source_vocabulary_id, source_code))::BIGINT AS n_codes, count(*)::BIGINT AS n_rows
  FROM source_to_concept_map WHERE target_concept_id IS NOT NULL GROUP BY 1)
SELECT (row_number() OVER (ORDER BY n_codes DESC, n_rows DESC, target_concept_id ASC))::INTEGER AS rank,
       target_concept_id, n_codes, n_rows
FROM per_target QUALIFY rank <= 100
