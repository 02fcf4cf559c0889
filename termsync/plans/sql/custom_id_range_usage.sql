-- Use of the custom id range.
WITH ids AS (SELECT DISTINCT concept_id FROM concept WHERE concept_id >= 2000000000),
nxt AS (SELECT greatest(2000000000, coalesce(max(concept_id) + 1, 2000000000))::BIGINT AS n FROM concept)
SELECT count(*)::BIGINT AS n_ids, min(concept_id) AS min_id, max(concept_id) AS max_id,
       CASE WHEN count(*) > 0 THEN max(concept_id) - min(concept_id) + 1 - count(*) ELSE 0 END::BIGINT AS unused_inside,
       (SELECT n FROM nxt) AS next_id, (2147483647 - (SELECT n FROM nxt) + 1)::BIGINT AS remaining_32bit
FROM ids
