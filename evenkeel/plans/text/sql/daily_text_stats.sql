SELECT
    CAST(sent_at AS DATE) AS sent_on,
    count(*) AS n_lines,
    CAST(sum(n_words) AS BIGINT) AS n_words,
    max(max_word_length) AS max_word_length,
    CAST(sum(occurrences) AS BIGINT) AS occurrences
FROM ({{tagged_text_ingest}}) JOIN text_lines USING (line_id)
GROUP BY ALL
