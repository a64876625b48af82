SELECT
    metric_name,
    CAST(row_number() OVER (PARTITION BY metric_name ORDER BY metric_value, line_id) AS INTEGER)
        AS place,
    line_id,
    metric_value
FROM ({{metric_readings}})
QUALIFY place <= 10
