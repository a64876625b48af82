SELECT
    make,
    model,
    count(*) AS n_offers,
    sum(sale_price) AS total_price,
    lowest_price,
    count(*) FILTER (sale_price = lowest_price) AS n_at_lowest,
    min(sale_price) FILTER (sale_price > lowest_price) AS second_lowest_price
FROM (
    SELECT *, min(sale_price) OVER (PARTITION BY make, model) AS lowest_price
    FROM ({{priced_offers}})
)
GROUP BY make, model, lowest_price
