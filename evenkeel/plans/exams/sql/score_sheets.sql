WITH slots AS (
    SELECT
        candidate_id,
        first_scores,
        if(n = 6, 'latest', 'attempt ' || n) AS slot,
        if(n = 6, last_score, first_scores[n]) AS score
    FROM (SELECT *, unnest(range(1, 7)) AS n FROM ({{attempt_history}}))
)
SELECT candidate_id, slot, score, score - first_scores[1] AS change FROM slots
