-- Each current record with the targets its local code had on the record's start date.
WITH current_records AS (
  SELECT * FROM drug_records
  QUALIFY row_number() OVER (PARTITION BY record_id ORDER BY loaded_at DESC) = 1
), matched AS (
  SELECT r.record_id, m.source_code, m.target_concept_id,
         m.source_code IS NOT NULL AND r.start_date BETWEEN m.valid_start_date AND m.valid_end_date AS in_force
  FROM current_records r
  LEFT JOIN source_to_concept_map m ON m.source_code = r.local_code AND m.source_vocabulary_id = r.local_vocabulary_id
), targets AS (
  SELECT DISTINCT record_id, target_concept_id FROM matched WHERE in_force AND target_concept_id IS NOT NULL
), reasons AS (
  SELECT record_id, CASE WHEN bool_or(in_force) THEN 'no target' WHEN count(source_code) > 0 THEN 'out of date' ELSE 'unknown code' END AS reason
  FROM matched GROUP BY record_id
)
SELECT r.record_id, r.person_id, r.start_date, r.local_vocabulary_id, r.local_code, t.target_concept_id,
       CASE WHEN t.record_id IS NULL THEN reason ELSE 'mapped' END AS status
FROM current_records r JOIN reasons USING (record_id) LEFT JOIN targets t USING (record_id)
