-- Concepts whose name differs from the map description only in case or white space.
SELECT DISTINCT c.concept_id, c.vocabulary_id, c.concept_code, c.concept_name, m.source_code_description
FROM concept c JOIN source_to_concept_map m ON c.vocabulary_id = m.source_vocabulary_id AND c.concept_code = m.source_code
WHERE c.concept_name <> m.source_code_description
  AND lower(regexp_replace(trim(regexp_replace(c.concept_name, '\s+', ' ', 'g')), '\s+', ' ', 'g'))
    = lower(regexp_replace(trim(regexp_replace(m.source_code_description, '\s+', ' ', 'g')), '\s+', ' ', 'g'))
