SELECT title AS "Title", rating AS "Rating", release_date AS "Release"
FROM ({{movies_ingest}})
WHERE major_genre = 'Comedy' AND rating > 6.5
