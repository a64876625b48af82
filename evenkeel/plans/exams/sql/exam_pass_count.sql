WITH lines AS ({{exam_files_ingest}})
SELECT count(DISTINCT candidate_id) AS n_passed
FROM lines
WHERE file_kind = 'ids' AND candidate_id IN (SELECT candidate_id FROM lines WHERE score > 9)
