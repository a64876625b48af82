WITH lines AS (
    SELECT
        pieces[1] AS sender,
        CASE WHEN pieces[2] = '' THEN ['']
             WHEN rtrim(pieces[2], ' ') = '' THEN []
             ELSE string_split(rtrim(pieces[2], ' '), ' ') END AS words
    FROM (SELECT string_split(line, '//') AS pieces FROM text_lines)
    WHERE [piece FOR piece IN pieces[2:] IF piece != ''] != []
)
SELECT
    sender,
    count(*) AS n_lines,
    CAST(sum(len(words)) AS BIGINT) AS n_words,
    CAST(coalesce(max(list_max(
        [length(word) + len(regexp_extract_all(word, '[\x{10000}-\x{10FFFF}]')) FOR word IN words]
    )), 0) AS INTEGER) AS max_word_length,
    CAST(sum(len([word FOR word IN words IF word = 'imperdiet'])) AS BIGINT) AS occurrences
FROM lines
GROUP BY sender
