SELECT
    CAST(row_number() OVER (ORDER BY metric_value, metric_name) AS INTEGER) AS place,
    metric_name,
    metric_value
FROM ({{metric_readings}})
QUALIFY place <= 10
