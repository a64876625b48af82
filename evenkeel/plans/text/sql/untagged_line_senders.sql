WITH lines AS ({{cut_text_lines}}), training AS (
    SELECT * FROM lines WHERE sender IN (SELECT CAST(n AS VARCHAR) FROM range(1, 201) AS t(n))
), senders AS (
    SELECT sender, count(*) / sum(count(*)) OVER () AS share, sum(len(words)) AS n_words
    FROM training
    GROUP BY sender
), uses AS (
    SELECT sender, word, count(*) AS n
    FROM (SELECT sender, unnest(words) AS word FROM training)
    GROUP BY ALL
), terms AS (
    SELECT line_id, senders.*, word, word IN (SELECT word FROM uses) AS is_known
    FROM (SELECT line_id, unnest(words) AS word FROM lines WHERE sender = ''), senders
), scores AS (
    SELECT
        line_id,
        sender,
        ln(share) + sum(CASE WHEN is_known THEN ln(
            (coalesce(n, 0) + 0.1e0) / (n_words + 0.1e0 * (SELECT count(DISTINCT word) FROM uses))
        ) ELSE 0 END) AS score
    FROM terms LEFT JOIN uses USING (sender, word)
    GROUP BY line_id, sender, share
)
SELECT line_id, min(sender) AS sender, max(score) AS log_score
FROM (SELECT * FROM scores QUALIFY score >= max(score) OVER (PARTITION BY line_id) - 1e-6)
GROUP BY line_id
