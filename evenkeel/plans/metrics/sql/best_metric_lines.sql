SELECT CAST(row_number() OVER (ORDER BY metric_value, line_id) AS INTEGER) AS place, *
FROM ({{metric_readings}})
QUALIFY place <= 10
