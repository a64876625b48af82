SELECT line_id, row_number() OVER (ORDER BY rating DESC NULLS LAST, line_id) AS place, title, rating
FROM ({{export_clean_movies}})
