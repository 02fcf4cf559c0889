-- Map rows with their target's domain and class.
SELECT m.source_code, m.source_vocabulary_id, m.source_code_description, m.target_concept_id,
       c.domain_id AS target_domain_id, c.concept_class_id AS target_concept_class_id
FROM source_to_concept_map m JOIN concept c ON m.target_concept_id = c.concept_id
