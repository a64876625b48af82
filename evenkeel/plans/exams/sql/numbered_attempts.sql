SELECT *, row_number() OVER (PARTITION BY candidate_id ORDER BY taken_at, score) AS number
FROM (SELECT DISTINCT * FROM exam_scores WHERE isfinite(score) AND taken_at IS NOT NULL)
