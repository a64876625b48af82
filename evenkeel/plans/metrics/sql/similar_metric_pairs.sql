WITH readings AS ({{metric_readings}})
SELECT
    l.line_id AS left_line_id,
    r.line_id AS right_line_id,
    metric_name,
    l.metric_value AS left_value,
    r.metric_value AS right_value
FROM readings AS l JOIN readings AS r USING (metric_name)
WHERE l.line_id < r.line_id AND abs(l.metric_value - r.metric_value) <= 0.100000001e0
