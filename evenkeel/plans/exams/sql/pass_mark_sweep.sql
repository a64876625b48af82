WITH best AS ({{registered_best_scores}})
SELECT
    CAST(tenths AS INTEGER) AS mark_tenths,
    (SELECT count(*) FROM best WHERE best_score > tenths / 10) AS n_above,
    (SELECT count(*) FROM best WHERE best_score >= tenths / 10) AS n_at_least
FROM range(100) AS marks(tenths)
