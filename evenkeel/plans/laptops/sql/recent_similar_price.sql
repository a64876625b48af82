SELECT l.*, count(sale_price) AS n_offers, avg(sale_price) AS avg_price
FROM (SELECT DISTINCT * FROM ({{usable_laptops}})) AS l
LEFT JOIN ({{usable_offers}}) AS o
    ON l.make = o.make AND l.model = o.model AND abs(l.proc_speed - o.proc_speed) <= 0.100000001e0
    AND listed_at > stocked_at - INTERVAL 720 HOURS AND listed_at <= stocked_at
WHERE registration IS NOT NULL AND stocked_at IS NOT NULL
GROUP BY ALL
