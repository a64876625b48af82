SELECT
    word,
    count(*) AS n_uses,
    count(DISTINCT sender) AS n_senders,
    word IN (SELECT word FROM word_list) AS is_listed
FROM ({{plain_words}})
GROUP BY word
