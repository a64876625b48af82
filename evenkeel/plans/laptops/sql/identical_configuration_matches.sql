SELECT make, model, proc_speed, n_laptops, count(*) AS n_offers, avg(sale_price) AS avg_price
FROM (SELECT make, model, proc_speed, count(*) AS n_laptops FROM ({{usable_laptops}}) GROUP BY ALL)
JOIN ({{usable_offers}}) USING (make, model, proc_speed)
GROUP BY ALL
