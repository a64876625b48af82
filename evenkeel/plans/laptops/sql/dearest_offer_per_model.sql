SELECT * EXCLUDE (proc_speed)
FROM ({{priced_offers}})
QUALIFY row_number() OVER (PARTITION BY make, model ORDER BY sale_price DESC, offer_id DESC) = 1
