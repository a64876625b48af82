WITH delivered AS (
    SELECT candidate_id, max(score) AS score
    FROM ({{exam_files_ingest}})
    WHERE score IS NOT NULL
    GROUP BY ALL
)
SELECT
    candidate_id,
    standing.best_score AS previous_score,
    greatest(standing.best_score, score) AS best_score,
    CASE WHEN standing.best_score IS NULL THEN 'inserted'
         WHEN score > standing.best_score THEN 'raised'
         ELSE 'kept' END AS outcome
FROM ({{best_scores}}) AS standing FULL JOIN delivered USING (candidate_id)
