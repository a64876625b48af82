SELECT * FROM laptop_offers WHERE make IS NOT NULL AND model IS NOT NULL AND isfinite(sale_price)
