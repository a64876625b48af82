SELECT
    sender,
    translate(rtrim(raw, ',.'), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS word
FROM (SELECT sender, unnest(words) AS raw FROM ({{cut_text_lines}}))
WHERE sender != '' AND word != ''
