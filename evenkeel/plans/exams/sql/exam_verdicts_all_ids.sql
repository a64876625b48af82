SELECT
    candidate_id,
    CASE WHEN count(score) > 0 THEN min(email) END AS email,
    CASE WHEN count(score) > 0 AND count(email) > 0
         THEN if(max(score) >= 9, 'PASSED', 'FAILED') END AS verdict
FROM ({{exam_files_ingest}})
WHERE problem IS NULL
GROUP BY candidate_id
