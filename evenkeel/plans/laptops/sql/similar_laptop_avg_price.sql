SELECT registration, avg(sale_price) AS avg_price
FROM ({{same_model_pairs}})
WHERE distance <= 0.100000001e0 AND registration IS NOT NULL
GROUP BY ALL
