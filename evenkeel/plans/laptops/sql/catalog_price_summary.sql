WITH offers AS (
    SELECT * FROM laptop_offers WHERE isfinite(sale_price)
), listed AS (
    SELECT make, model, sale_price
    FROM (SELECT DISTINCT * FROM laptop_models) LEFT JOIN offers USING (make, model)
)
SELECT 'model' AS summary_level, make, model,
    count(sale_price) AS n_offers, avg(sale_price) AS avg_price
FROM listed GROUP BY make, model
UNION ALL
SELECT 'make', make, NULL, count(sale_price), avg(sale_price) FROM listed GROUP BY make
UNION ALL
SELECT 'listed', NULL, NULL, count(sale_price), avg(sale_price) FROM listed
UNION ALL
SELECT 'unlisted', NULL, NULL, count(*), avg(sale_price)
FROM offers ANTI JOIN laptop_models USING (make, model)
