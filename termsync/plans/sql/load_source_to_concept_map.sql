-- The delivered map, already typed as declared, loads unchanged.
SELECT * FROM source_to_concept_map
