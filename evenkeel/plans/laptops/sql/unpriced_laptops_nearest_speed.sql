WITH distances AS (
    SELECT l.*, o.proc_speed AS offer_speed, o.price, abs(l.proc_speed - o.proc_speed) AS distance
    FROM (SELECT DISTINCT * EXCLUDE (stocked_at) FROM ({{usable_laptops}})) AS l
    LEFT JOIN (
        SELECT make, model, proc_speed, avg(sale_price) AS price
        FROM ({{usable_offers}})
        GROUP BY ALL
    ) AS o USING (make, model)
    WHERE registration IS NOT NULL
), measured AS (
    SELECT *, min(distance) OVER (PARTITION BY registration, make, model, proc_speed) AS shortest
    FROM distances
)
SELECT
    registration,
    make,
    model,
    proc_speed,
    min(offer_speed) AS nearest_speed,
    arg_min(price, offer_speed) AS fallback_price
FROM measured
WHERE shortest IS NULL OR (shortest > 0.100000001e0 AND distance <= shortest + 1e-9)
GROUP BY ALL
