SELECT
    l.make,
    l.model,
    l.proc_speed,
    count(sale_price) AS n_offers,
    min(sale_price) AS min_price,
    median(sale_price) AS median_price,
    avg(sale_price) AS avg_price,
    max(sale_price) AS max_price
FROM (SELECT DISTINCT make, model, proc_speed FROM ({{usable_laptops}})) AS l
LEFT JOIN ({{usable_offers}}) AS o
    ON l.make = o.make AND l.model = o.model AND abs(l.proc_speed - o.proc_speed) <= 0.100000001e0
GROUP BY ALL
