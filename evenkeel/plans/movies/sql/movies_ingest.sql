SELECT
    line_id,
    object IS NOT NULL AS is_valid,
    json_extract_string(object, '$.Title') AS title,
    json_extract_string(object, '$.Major_Genre') AS major_genre,
    json_extract_string(object, '$.Release_Date') AS release_date,
    CASE WHEN json_type(object, '$.IMDB_Rating') IN ('DOUBLE', 'BIGINT', 'UBIGINT')
         THEN TRY_CAST(json_extract_string(object, '$.IMDB_Rating') AS DOUBLE) END AS rating
FROM ({{movie_objects}})
