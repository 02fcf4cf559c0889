-- Vocabulary ids held by two or more registry rows.
SELECT vocabulary_id, count(*)::BIGINT AS n_rows,
       count(DISTINCT (vocabulary_id, vocabulary_name, vocabulary_reference, vocabulary_version, vocabulary_concept_id))::BIGINT AS n_distinct_rows,
       list_sort(list(DISTINCT vocabulary_name) FILTER (WHERE vocabulary_name IS NOT NULL)) AS names
FROM vocabulary GROUP BY 1 HAVING count(*) >= 2
