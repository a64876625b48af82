WITH offers AS (
    SELECT offer_id, proc_speed, sale_price
    FROM laptop_offers
    WHERE isfinite(proc_speed) AND proc_speed > 0 AND proc_speed < 10
      AND isfinite(sale_price) AND sale_price > 0
), rivals AS (
    SELECT proc_speed AS speed, min(sale_price) AS price FROM offers GROUP BY ALL
)
SELECT * FROM offers
WHERE NOT EXISTS (
    SELECT 1 FROM rivals
    WHERE speed >= proc_speed AND price <= sale_price AND (speed > proc_speed OR price < sale_price)
)
