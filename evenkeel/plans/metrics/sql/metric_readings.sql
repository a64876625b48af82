SELECT line_id, metric_name, metric_value FROM ({{parsed_metric_lines}}) WHERE problem IS NULL
