SELECT * FROM ({{best_scores}}) WHERE candidate_id IN (SELECT candidate_id FROM candidates)
