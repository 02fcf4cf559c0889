-- First free custom concept id.
WITH start_id AS (SELECT greatest(2000000000, coalesce(max(concept_id) + 1, 2000000000))::BIGINT AS s FROM concept)
SELECT s AS next_id FROM start_id
