-- Mapping edges without their reverse edge.
WITH e AS (SELECT DISTINCT concept_id_1, concept_id_2, relationship_id FROM concept_relationship
           WHERE relationship_id IN ('Maps to', 'Maps from', 'Mapped from'))
SELECT * FROM e
WHERE NOT EXISTS (
  SELECT 1 FROM e r WHERE r.concept_id_1 = e.concept_id_2 AND r.concept_id_2 = e.concept_id_1
    AND ((e.relationship_id = 'Maps to' AND r.relationship_id IN ('Maps from', 'Mapped from'))
      OR (e.relationship_id <> 'Maps to' AND r.relationship_id = 'Maps to')))
