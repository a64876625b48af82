SELECT
    l.*,
    o.offer_id,
    o.proc_speed AS offer_speed,
    o.sale_price,
    abs(l.proc_speed - o.proc_speed) AS distance
FROM ({{usable_laptops}}) AS l JOIN ({{usable_offers}}) AS o USING (make, model)
