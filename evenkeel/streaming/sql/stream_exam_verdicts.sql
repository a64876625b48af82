SELECT candidate_id, email, best_score, if(best_score >= 9, 'PASSED', 'FAILED') AS verdict
FROM ({{latest_addresses}}) JOIN ({{best_scores}}) USING (candidate_id)
