WITH gaps AS (
    SELECT *, seen_at - lag(seen_at) OVER (PARTITION BY person_id ORDER BY seen_at) AS gap
    FROM ({{valid_encounters}})
    WHERE seen_at IS NOT NULL
), numbered AS (
    SELECT *, count(*) FILTER (gap > INTERVAL 30 MINUTES)
        OVER (PARTITION BY person_id ORDER BY seen_at) AS session_no
    FROM gaps
)
SELECT
    person_id,
    min(seen_at) AS started_at,
    max(seen_at) AS ended_at,
    count(*) AS n_readings,
    min(approach_value) AS closest
FROM numbered
GROUP BY person_id, session_no
