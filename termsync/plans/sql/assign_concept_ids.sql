-- Dense ids for every map row in (vocabulary, code, description, target) order.
WITH start_id AS (SELECT greatest(2000000000, coalesce(max(concept_id) + 1, 2000000000))::BIGINT AS s FROM concept)
SELECT source_code, source_vocabulary_id, source_code_description, target_concept_id,
       (start_id.s + row_number() OVER (ORDER BY source_vocabulary_id ASC NULLS LAST, source_code ASC NULLS LAST,
          source_code_description ASC NULLS LAST, target_concept_id ASC NULLS LAST) - 1)::BIGINT AS concept_id
FROM source_to_concept_map CROSS JOIN start_id
