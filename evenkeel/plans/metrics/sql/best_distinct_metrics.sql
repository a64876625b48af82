SELECT CAST(row_number() OVER (ORDER BY metric_value) AS INTEGER) AS place, *
FROM (SELECT min(metric_name) AS metric_name, metric_value FROM ({{metric_readings}}) GROUP BY ALL)
QUALIFY place <= 10
