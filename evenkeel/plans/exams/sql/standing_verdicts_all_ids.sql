SELECT
    candidate_id,
    CASE WHEN best_score IS NOT NULL THEN address END AS email,
    CASE WHEN best_score IS NOT NULL AND address IS NOT NULL
         THEN if(best_score >= 9, 'PASSED', 'FAILED') END AS verdict
FROM (SELECT DISTINCT candidate_id FROM candidates)
FULL JOIN (SELECT candidate_id, min(email) AS address FROM exam_emails GROUP BY ALL)
    USING (candidate_id)
FULL JOIN ({{best_scores}}) USING (candidate_id)
