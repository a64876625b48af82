WITH attempts AS (
    SELECT *, min(number) FILTER (score >= 9) OVER (PARTITION BY candidate_id) AS first_pass
    FROM ({{numbered_attempts}})
)
SELECT
    CAST(least(number, 6) AS INTEGER) AS attempt_no,
    count(*) AS n_attempts,
    avg(score) AS avg_score,
    count(*) FILTER (score >= 9) / count(*) AS pass_rate,
    count(*) FILTER (number = first_pass) AS n_first_passes
FROM attempts
GROUP BY ALL
