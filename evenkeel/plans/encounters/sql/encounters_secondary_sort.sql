SELECT
    person_id,
    row_number() OVER by_distance AS place,
    approach_value,
    approach_value - lag(approach_value) OVER by_distance AS gap
FROM ({{valid_encounters}})
WINDOW by_distance AS (PARTITION BY person_id ORDER BY approach_value)
