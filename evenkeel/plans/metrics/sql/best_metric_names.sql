SELECT metric_name, min(metric_value) AS metric_value
FROM ({{metric_readings}})
GROUP BY ALL
ORDER BY 2, 1
LIMIT 10
