SELECT
    checked.*,
    CASE WHEN problem IS NOT NULL THEN line END AS line,
    CASE WHEN problem IS NULL THEN checked.file_kind ELSE 'quarantine' END AS destination
FROM ({{exam_files_ingest}}) AS checked JOIN exam_lines USING (line_id)
