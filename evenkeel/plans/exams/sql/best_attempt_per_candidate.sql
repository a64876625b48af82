SELECT candidate_id, score AS best_score, taken_at
FROM exam_scores
WHERE isfinite(score)
QUALIFY row_number() OVER (
    PARTITION BY candidate_id ORDER BY score DESC, taken_at DESC NULLS LAST) = 1
