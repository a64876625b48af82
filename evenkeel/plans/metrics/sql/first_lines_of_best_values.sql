SELECT CAST(dense_rank() OVER (ORDER BY metric_value) AS INTEGER) AS place, *
FROM ({{metric_readings}})
QUALIFY place <= 10 AND line_id = min(line_id) OVER (PARTITION BY metric_value)
