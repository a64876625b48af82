SELECT * FROM encounters
WHERE person_id IS NOT NULL AND isfinite(approach_value) AND approach_value >= 0
