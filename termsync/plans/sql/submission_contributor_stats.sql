-- Submissions per contributor by status.
WITH status AS (
  SELECT s.*, CASE
      WHEN s.source_value IS NULL OR regexp_replace(s.source_value, '^\s+|\s+$', '', 'g') = '' THEN 'missing_source'
      WHEN s.target_concept_id IS NULL THEN 'missing_target'
      WHEN NOT EXISTS (SELECT 1 FROM concept c WHERE c.concept_id = s.target_concept_id AND c.standard_concept = 'S') THEN 'not_standard'
      ELSE 'valid' END AS status,
    regexp_replace(s.source_value, '^\s+|\s+$', '', 'g') AS code
  FROM mapping_submissions s)
SELECT contributor, count(*)::BIGINT AS n_submissions,
       count(*) FILTER (WHERE status = 'valid')::BIGINT AS n_valid,
       count(*) FILTER (WHERE status = 'missing_source')::BIGINT AS n_missing_source,
       count(*) FILTER (WHERE status = 'missing_target')::BIGINT AS n_missing_target,
       count(*) FILTER (WHERE status = 'not_standard')::BIGINT AS n_not_standard,
       max(submitted_at) AS last_submitted_at
FROM status GROUP BY 1
