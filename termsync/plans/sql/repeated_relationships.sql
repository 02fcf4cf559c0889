-- Edges stored more than once.
SELECT concept_id_1, concept_id_2, relationship_id, count(*)::BIGINT AS n_rows
FROM concept_relationship GROUP BY 1, 2, 3 HAVING count(*) >= 2
