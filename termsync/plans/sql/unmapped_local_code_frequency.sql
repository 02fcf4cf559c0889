-- Local codes in drug records that the map lacks.
SELECT d.local_vocabulary_id, d.local_code, count(*)::BIGINT AS n_records,
       count(DISTINCT d.person_id)::BIGINT AS n_persons, max(d.recorded_at) AS last_recorded_at
FROM drug_records d
WHERE d.local_code IS NOT NULL AND NOT EXISTS (
  SELECT 1 FROM source_to_concept_map m
  WHERE m.source_code = d.local_code AND m.source_vocabulary_id = d.local_vocabulary_id)
GROUP BY 1, 2
