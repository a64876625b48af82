SELECT
    sender,
    date_trunc('hour', sent_at) AS hour_start,
    count(*) AS n_lines,
    CAST(sum(n_words) AS BIGINT) AS n_words,
    CAST(sum(occurrences) AS BIGINT) AS occurrences
FROM ({{tagged_text_ingest}}) JOIN text_lines USING (line_id)
WHERE sent_at IS NOT NULL
GROUP BY ALL
