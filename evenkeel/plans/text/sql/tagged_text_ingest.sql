SELECT
    line_id,
    sender,
    body,
    len(words) AS n_words,
    CAST(coalesce(list_max([length(word) FOR word IN words]), 0) AS INTEGER) AS max_word_length,
    len([word FOR word IN words IF word = 'imperdiet']) AS occurrences
FROM ({{cut_text_lines}})
WHERE sender != ''
