SELECT
    sender,
    count(*) AS n_lines,
    CAST(sum(m.n_words) AS BIGINT) AS n_words,
    list_sum(max(m.n_words, 3)) / nullif(sum(m.n_words), 0) AS share_in_longest
FROM ({{tagged_text_ingest}}) AS m
GROUP BY sender
