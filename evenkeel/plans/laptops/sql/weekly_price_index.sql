WITH RECURSIVE offers AS (
    SELECT *, CAST(date_trunc('week', listed_at) AS DATE) AS week_start
    FROM ({{usable_offers}})
    WHERE sale_price > 0 AND listed_at IS NOT NULL
), steps(step, week_start, n_offers, factor) AS (
    SELECT 0, week_start, count(*), 1e0 FROM offers GROUP BY week_start
    UNION ALL
    SELECT step + 1, week_start, count(*), sum(sale_price) / sum(level)
    FROM (
        SELECT *, sum(sale_price) OVER same / sum(factor) OVER same AS level
        FROM offers JOIN steps USING (week_start)
        WHERE step < 10
        WINDOW same AS (PARTITION BY make, model, proc_speed)
    )
    GROUP BY step, week_start
)
SELECT week_start, n_offers, factor / first(factor) OVER (ORDER BY week_start) AS price_index
FROM steps
WHERE step = 10
