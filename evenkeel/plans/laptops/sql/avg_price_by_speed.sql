SELECT offer_speed AS proc_speed, avg(sale_price) AS avg_price
FROM ({{same_model_pairs}}) AS p
WHERE offer_speed IN (p.proc_speed, p.proc_speed - 0.1e0, p.proc_speed + 0.1e0)
GROUP BY offer_speed
