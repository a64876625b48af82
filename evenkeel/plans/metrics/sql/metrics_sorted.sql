SELECT
    line_id,
    row_number() OVER (ORDER BY metric_value, metric_name, line_id) AS place,
    metric_name,
    metric_value
FROM ({{metric_readings}})
