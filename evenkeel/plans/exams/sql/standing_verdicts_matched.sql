SELECT candidate_id, email, if(best_score >= 9, 'PASSED', 'FAILED') AS verdict
FROM candidates JOIN exam_emails USING (candidate_id) JOIN ({{best_scores}}) USING (candidate_id)
