SELECT * FROM ({{metric_readings}}) ORDER BY metric_value, metric_name, line_id
