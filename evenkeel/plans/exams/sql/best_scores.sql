SELECT candidate_id, max(score) AS best_score FROM exam_scores WHERE isfinite(score) GROUP BY ALL
