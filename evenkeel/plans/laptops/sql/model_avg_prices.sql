SELECT make, model, count(*) AS n_offers, avg(sale_price) AS avg_price
FROM ({{priced_offers}})
GROUP BY ALL
