-- Drug-code concepts with malformed or shared codes.
WITH n AS (SELECT concept_id, concept_code FROM concept WHERE vocabulary_id = 'NDC'),
f AS (SELECT concept_id, concept_code,
             concept_code IS NULL OR NOT regexp_full_match(concept_code, '[0-9]{11}') AS bad_format,
             CASE WHEN concept_code IS NULL THEN 0 ELSE count(*) OVER (PARTITION BY concept_code) END::BIGINT AS n_same_code
      FROM n)
SELECT * FROM f WHERE bad_format OR n_same_code >= 2
