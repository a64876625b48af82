WITH ids AS ({{all_candidate_ids}}), best AS ({{best_scores}}), addresses AS (
    SELECT DISTINCT candidate_id, trim(email, ' ') FROM exam_emails WHERE trim(email, ' ') != ''
)
SELECT candidate_id, 'not_registered' AS issue FROM ids ANTI JOIN candidates USING (candidate_id)
UNION SELECT candidate_id, 'listed_twice' FROM candidates GROUP BY 1 HAVING count(*) > 1
UNION SELECT candidate_id, 'no_score' FROM ids ANTI JOIN best USING (candidate_id)
UNION SELECT candidate_id, 'no_email' FROM ids ANTI JOIN addresses USING (candidate_id)
UNION SELECT candidate_id, 'several_emails' FROM addresses GROUP BY 1 HAVING count(*) > 1
UNION SELECT candidate_id, 'score_out_of_range' FROM exam_scores
    WHERE isfinite(score) AND (score < 0 OR score > 9.9e0)
UNION SELECT candidate_id, 'borderline' FROM best WHERE best_score = 9
