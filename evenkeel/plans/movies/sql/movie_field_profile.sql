WITH objects AS (
    SELECT * FROM ({{movie_objects}}) WHERE object IS NOT NULL
), counts AS (
    SELECT
        field.key AS field_name,
        CASE field.type
            WHEN 'BIGINT' THEN 'integer'
            WHEN 'UBIGINT' THEN 'integer'
            WHEN 'DOUBLE' THEN 'float'
            WHEN 'VARCHAR' THEN 'string'
            ELSE lower(field.type) END AS json_type,
        count(*) AS n_lines
    FROM objects, json_each(object) AS field
    GROUP BY ALL
)
SELECT
    *,
    CAST((SELECT count(*) FROM objects) - sum(n_lines) OVER (PARTITION BY field_name) AS BIGINT)
        AS n_missing
FROM counts
