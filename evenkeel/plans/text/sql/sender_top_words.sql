SELECT
    sender,
    CAST(row_number() OVER (PARTITION BY sender ORDER BY n_uses DESC, word) AS INTEGER) AS place,
    word,
    n_uses
FROM (SELECT sender, word, count(*) AS n_uses FROM ({{plain_words}}) GROUP BY ALL)
QUALIFY place <= 10
