SELECT metric_name, metric_value FROM ({{metric_readings}})
