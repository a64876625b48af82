SELECT line_id, title FROM ({{movies_ingest}}) WHERE major_genre = 'Comedy' AND rating > 6.5
