SELECT * FROM ({{export_clean_movies}}) ORDER BY rating DESC NULLS LAST, line_id
