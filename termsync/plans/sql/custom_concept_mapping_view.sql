-- Prefixed custom concepts with their Maps to targets.
WITH e AS (SELECT DISTINCT concept_id_1, concept_id_2 FROM concept_relationship WHERE relationship_id = 'Maps to')
SELECT c.concept_id, c.vocabulary_id, c.concept_code, c.concept_name, e.concept_id_2 AS target_concept_id,
       t.concept_name AS target_name, t.domain_id AS target_domain_id, t.vocabulary_id AS target_vocabulary_id,
       t.standard_concept AS target_standard_concept
FROM concept c LEFT JOIN e ON e.concept_id_1 = c.concept_id LEFT JOIN concept t ON t.concept_id = e.concept_id_2
WHERE starts_with(c.vocabulary_id, 'CH_')
