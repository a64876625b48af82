SELECT
    line_id,
    sent_at,
    if(mark > 0, trim(left(line, mark - 1), ' '), '') AS sender,
    trim(if(mark > 0, substr(line, mark + 2), line), ' ') AS body,
    [word FOR word IN string_split(body, ' ') IF word != ''] AS words
FROM (SELECT *, strpos(line, '//') AS mark FROM text_lines)
