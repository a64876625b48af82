WITH listed AS (
    SELECT
        candidate_id,
        list(score ORDER BY number) AS scores,
        min(number) FILTER (score >= 9) AS passing_attempt
    FROM ({{numbered_attempts}})
    GROUP BY ALL
)
SELECT
    candidate_id,
    len(scores) AS n_attempts,
    scores[:5] AS first_scores,
    [scores[i + 1] - scores[i] FOR i IN range(1, least(5, len(scores)))] AS gains,
    scores[-1] AS last_score,
    passing_attempt
FROM listed
