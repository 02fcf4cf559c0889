-- The map with each accepted code's rows replaced by the accepted mapping.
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
  QUALIFY row_number() OVER (PARTITION BY code, source_vocabulary_id ORDER BY submitted_at DESC, submission_id DESC) = 1)
SELECT * FROM source_to_concept_map m
WHERE NOT EXISTS (SELECT 1 FROM accepted a WHERE a.source_value = m.source_code AND a.source_vocabulary_id = m.source_vocabulary_id)
UNION ALL
SELECT a.source_value, 0::BIGINT, a.source_vocabulary_id, a.source_description, a.target_concept_id, c.vocabulary_id,
       CAST(a.submitted_at AS DATE), DATE '2099-12-31', NULL::VARCHAR
FROM accepted a LEFT JOIN concept c ON c.concept_id = a.target_concept_id
