-- Drug records' local codes mapped through the source-to-concept map.
WITH t AS (SELECT DISTINCT source_code, source_vocabulary_id, target_concept_id FROM source_to_concept_map)
SELECT d.record_id, d.person_id, d.local_code, d.local_vocabulary_id, t.target_concept_id,
       t.source_code IS NOT NULL AS matched
FROM drug_records d LEFT JOIN t ON d.local_code = t.source_code AND d.local_vocabulary_id = t.source_vocabulary_id
