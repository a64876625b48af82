SELECT *, if(score >= 9, 'PASSED', 'FAILED') AS verdict FROM exam_scores WHERE isfinite(score)
