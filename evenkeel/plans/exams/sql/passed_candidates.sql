SELECT candidate_id, candidate_name, best_score
FROM candidates JOIN ({{passing_ids}}) USING (candidate_id)
