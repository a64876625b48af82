SELECT person_id, CASE WHEN isfinite(approach_value) THEN approach_value END AS approach_value
FROM encounters
