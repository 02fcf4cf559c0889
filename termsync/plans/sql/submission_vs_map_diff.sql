-- Accepted contributions compared with the map.
WITH status AS (
  SELECT s.*, CASE
      WHEN s.source_value IS NULL OR regexp_replace(s.source_value, '^\s+|\s+$', '', 'g') = '' THEN 'missing_source'
      WHEN s.target_concept_id IS NULL THEN 'missing_target'
      WHEN NOT EXISTS (SELECT 1 FROM concept c WHERE c.concept_id = s.target_concept_id AND c.standard_concept = 'S') THEN 'not_standard'
      ELSE 'valid' END AS status,
    regexp_replace(s.source_value, '^\s+|\s+$', '', 'g') AS code
  FROM mapping_submissions s), accepted AS (
  SELECT code AS source_value, source_vocabulary_id, source_description, target_concept_id, contributor, submission_id, submitted_at
  FROM status WHERE status = 'valid'
  QUALIFY row_number() OVER (PARTITION BY code, source_vocabulary_id ORDER BY submitted_at DESC, submission_id DESC) = 1),
m AS (SELECT source_code, source_vocabulary_id, list_sort(list(DISTINCT target_concept_id) FILTER (WHERE target_concept_id IS NOT NULL)) AS map_targets,
             bool_or(true) AS known
      FROM source_to_concept_map GROUP BY 1, 2)
SELECT a.source_value, a.source_vocabulary_id, a.target_concept_id,
       CASE WHEN m.known IS NULL THEN 'new_code'
            WHEN list_contains(m.map_targets, a.target_concept_id) THEN 'same_target'
            ELSE 'different_target' END AS change,
       coalesce(m.map_targets, []::BIGINT[]) AS map_targets
FROM accepted a LEFT JOIN m ON m.source_code = a.source_value AND m.source_vocabulary_id = a.source_vocabulary_id
