SELECT
    make,
    model,
    proc_speed AS laptop_speed,
    offer_speed,
    count(*) AS n_pairs,
    avg(sale_price) AS avg_price
FROM ({{same_model_pairs}})
WHERE distance <= 0.100000001e0
GROUP BY ALL
