SELECT make, model, proc_speed, n_offers, avg_price
FROM ({{configuration_price_guide}})
WHERE n_offers > 0
