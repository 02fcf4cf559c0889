-- Reverse mapping edges from map targets back to local concepts.
SELECT m.target_concept_id AS concept_id_1, c.concept_id AS concept_id_2, 'Maps from' AS relationship_id,
       DATE '1970-01-01' AS valid_start_date, DATE '2099-12-31' AS valid_end_date, NULL::VARCHAR AS invalid_reason
FROM concept c JOIN source_to_concept_map m ON c.concept_code = m.source_code AND c.vocabulary_id = m.source_vocabulary_id
