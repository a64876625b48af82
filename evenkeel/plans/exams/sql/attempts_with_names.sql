SELECT candidate_id, candidate_name, CASE WHEN isfinite(score) THEN score END AS score, taken_at
FROM exam_scores JOIN candidates USING (candidate_id)
