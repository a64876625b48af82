WITH n AS (
    SELECT candidate_id, count(*) AS n_rows,
        list(candidate_name ORDER BY candidate_name) FILTER (candidate_name IS NOT NULL) AS found
    FROM candidates GROUP BY ALL
), s AS (
    SELECT candidate_id, count(*) AS n_rows,
        list(score ORDER BY score) FILTER (isfinite(score)) AS found
    FROM exam_scores GROUP BY ALL
), e AS (
    SELECT candidate_id, count(*) AS n_rows,
        list(email ORDER BY email) FILTER (email IS NOT NULL) AS found
    FROM exam_emails GROUP BY ALL
)
SELECT
    candidate_id,
    coalesce(n.found, []) AS candidate_names,
    coalesce(s.found, []) AS scores,
    coalesce(e.found, []) AS emails,
    coalesce(n.n_rows, 0) + coalesce(s.n_rows, 0) + coalesce(e.n_rows, 0)
        - len(candidate_names) - len(scores) - len(emails) AS n_missing
FROM n FULL JOIN s USING (candidate_id) FULL JOIN e USING (candidate_id)
