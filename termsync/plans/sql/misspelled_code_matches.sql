-- Known codes within two typing errors of the local codes that the map lacks.
WITH known AS (
  SELECT DISTINCT source_vocabulary_id AS local_vocabulary_id, source_code AS known_code FROM source_to_concept_map
), unknown AS (
  SELECT local_vocabulary_id, local_code, count(*) AS n_records FROM drug_records r
  WHERE local_vocabulary_id IS NOT NULL AND local_code IS NOT NULL
    AND NOT EXISTS (FROM known k WHERE k.local_vocabulary_id = r.local_vocabulary_id AND k.known_code = r.local_code)
  GROUP BY ALL
)
SELECT local_vocabulary_id, local_code, known_code,
       levenshtein(lower(trim(local_code, ' ')), lower(trim(known_code, ' ')))::INT AS distance, n_records
FROM unknown JOIN known USING (local_vocabulary_id)
WHERE distance <= 2
QUALIFY distance = min(distance) OVER (PARTITION BY local_vocabulary_id, local_code)
