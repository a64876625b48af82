WITH counted AS (
    SELECT candidate_id, candidate_name, score, email, count(*) AS n
    FROM (
        SELECT candidate_id, candidate_name FROM candidates
        UNION ALL BY NAME
        SELECT candidate_id, CASE WHEN isfinite(score) THEN score END AS score FROM exam_scores
        UNION ALL BY NAME
        SELECT candidate_id, email FROM exam_emails
    )
    GROUP BY ALL
), paged AS (
    SELECT *, (row_number() OVER in_order - 1) // 1000 + 1 AS page
    FROM counted
    WINDOW in_order AS (
        PARTITION BY candidate_id
        ORDER BY candidate_name NULLS FIRST, score NULLS FIRST, email NULLS FIRST
    )
)
SELECT
    candidate_id,
    page,
    coalesce(list(candidate_name ORDER BY candidate_name) FILTER (candidate_name IS NOT NULL), [])
        AS candidate_names,
    coalesce(list(score ORDER BY score) FILTER (score IS NOT NULL), [])
        AS scores,
    coalesce(list(email ORDER BY email) FILTER (email IS NOT NULL), [])
        AS emails,
    coalesce(list(n ORDER BY candidate_name) FILTER (candidate_name IS NOT NULL), [])
        AS candidate_names_copies,
    coalesce(list(n ORDER BY score) FILTER (score IS NOT NULL), [])
        AS scores_copies,
    coalesce(list(n ORDER BY email) FILTER (email IS NOT NULL), [])
        AS emails_copies,
    CAST(sum(if(candidate_name IS NULL AND score IS NULL AND email IS NULL, n, 0)) AS BIGINT)
        AS n_missing
FROM paged
GROUP BY ALL
