SELECT * FROM ({{priced_offers}}) WHERE isfinite(proc_speed)
