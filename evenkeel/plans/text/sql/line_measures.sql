SELECT * EXCLUDE (sender, body) FROM ({{tagged_text_ingest}})
