SELECT 'candidates' AS table_name, count(*) AS n_rows FROM candidates
UNION ALL SELECT 'exam_emails', count(*) FROM exam_emails
UNION ALL SELECT 'exam_scores', count(*) FROM exam_scores
