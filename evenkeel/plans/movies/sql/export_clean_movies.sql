SELECT * EXCLUDE (is_valid) FROM ({{movies_ingest}}) WHERE is_valid
