SELECT
    CASE WHEN score < 0 OR score >= 10 THEN NULL
         WHEN score >= 9 THEN 'A'
         WHEN score >= 8 THEN 'B'
         WHEN score >= 7 THEN 'C'
         WHEN score >= 6 THEN 'D'
         WHEN score >= 5 THEN 'E'
         ELSE 'F' END AS grade,
    count(*) AS n_attempts
FROM exam_scores
WHERE isfinite(score)
GROUP BY ALL
