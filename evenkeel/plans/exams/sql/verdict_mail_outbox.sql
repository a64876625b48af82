WITH names AS (
    SELECT candidate_id, min(trim(candidate_name, ' ')) AS name
    FROM candidates
    WHERE trim(candidate_name, ' ') != ''
    GROUP BY ALL
), mails AS (
    SELECT
        candidate_id,
        email,
        if(best_score >= 9, 'PASSED', 'FAILED') AS verdict,
        coalesce(name, 'candidate') AS name
    FROM ({{latest_addresses}}) JOIN ({{best_scores}}) USING (candidate_id)
    LEFT JOIN names USING (candidate_id)
)
SELECT
    candidate_id,
    email,
    verdict,
    if(name[1] BETWEEN 'a' AND 'z', upper(name[1]), name[1]) || name[2:]
        || ': ' || verdict AS message
FROM mails
