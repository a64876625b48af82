WITH sorted AS (
    SELECT list(metric_value ORDER BY metric_value) AS ascending, count(*) AS n
    FROM ({{metric_readings}})
)
SELECT CAST(p AS INTEGER) AS pct, ascending[greatest(1, (p * n + 99) // 100)] AS metric_value
FROM sorted, range(101) AS percents(p)
WHERE n > 0
