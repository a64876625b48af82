SELECT title AS "Title", rating AS "Rating", release_date AS "Release"
FROM ({{export_clean_movies}})
