SELECT
    line_id,
    nullif(split_part(line, ' ', 1), '') AS metric_name,
    CASE WHEN regexp_full_match(value, '[-+]?[0-9]+([.][0-9]+)?([eE][-+]?[0-9]+)?')
              AND isfinite(TRY_CAST(value AS DOUBLE))
         THEN TRY_CAST(value AS DOUBLE) END AS metric_value,
    CASE WHEN metric_name IS NULL THEN 'bad_metric_name'
         WHEN metric_value IS NULL THEN 'bad_metric_value' END AS problem
FROM (SELECT *, split_part(line, ' ', 2) AS value FROM metric_lines)
