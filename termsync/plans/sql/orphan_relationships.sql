-- Edges with a NULL end or an end that is not a concept id.
WITH f AS (
  SELECT concept_id_1, concept_id_2, relationship_id,
         concept_id_1 IS NULL OR NOT EXISTS (SELECT 1 FROM concept c WHERE c.concept_id = r.concept_id_1) AS missing_1,
         concept_id_2 IS NULL OR NOT EXISTS (SELECT 1 FROM concept c WHERE c.concept_id = r.concept_id_2) AS missing_2
  FROM concept_relationship r)
SELECT * FROM f WHERE missing_1 OR missing_2
