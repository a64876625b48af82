SELECT DISTINCT candidate_id, score FROM exam_scores WHERE isfinite(score)
