SELECT
    line_id,
    CASE WHEN json_valid(line) THEN CASE WHEN json_type(line) = 'OBJECT' THEN line END END AS object
FROM movie_lines
