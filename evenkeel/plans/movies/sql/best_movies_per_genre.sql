SELECT
    major_genre,
    CAST(row_number() OVER (PARTITION BY major_genre ORDER BY rating DESC, line_id) AS INTEGER)
        AS place,
    line_id,
    title,
    rating
FROM ({{movies_ingest}}) JOIN ({{movie_objects}}) USING (line_id)
WHERE json_type(object, '$.Major_Genre') = 'VARCHAR' AND rating > 6.5
QUALIFY place <= 10
