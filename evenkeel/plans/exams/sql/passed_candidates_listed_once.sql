SELECT candidate_id, max(candidate_name) AS candidate_name, best_score
FROM ({{passed_candidates}})
GROUP BY ALL
