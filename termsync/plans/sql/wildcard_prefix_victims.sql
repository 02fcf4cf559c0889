-- Concepts caught by the unescaped prefix pattern, with their edge counts.
SELECT c.concept_id, c.vocabulary_id, c.concept_code,
       (SELECT count(*) FROM concept_relationship r
        WHERE r.concept_id_1 = c.concept_id OR r.concept_id_2 = c.concept_id)::BIGINT AS n_edges
FROM concept c WHERE c.vocabulary_id LIKE 'CH_%' AND NOT starts_with(c.vocabulary_id, 'CH_')
