-- Concept counts per vocabulary, domain and standard flag.
SELECT vocabulary_id, domain_id, standard_concept, count(*)::BIGINT AS n_concepts,
       count(invalid_reason)::BIGINT AS n_invalid, count(*) FILTER (WHERE concept_id >= 2000000000)::BIGINT AS n_custom
FROM concept GROUP BY 1, 2, 3
