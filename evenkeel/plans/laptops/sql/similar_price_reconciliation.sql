SELECT
    registration,
    avg(sale_price) AS avg_price,
    avg(sale_price) FILTER (distance <= 0.1e0) AS avg_price_as_coded,
    count(*) FILTER (distance > 0.1e0) / count(*) AS missed_share
FROM ({{same_model_pairs}})
WHERE distance <= 0.100000001e0 AND registration IS NOT NULL
GROUP BY ALL
HAVING missed_share > 0
