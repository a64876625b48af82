WITH lines AS ({{exam_files_ingest}}), best AS (
    SELECT candidate_id, max(score) AS score FROM lines WHERE file_kind = 'scores' GROUP BY ALL
)
SELECT candidate_id, emails.email, if(best.score >= 9, 'PASSED', 'FAILED') AS verdict
FROM lines AS ids JOIN lines AS emails USING (candidate_id) JOIN best USING (candidate_id)
WHERE ids.file_kind = 'ids' AND emails.file_kind = 'emails'
