WITH fits AS (
    SELECT
        make,
        model,
        count(*) AS n_offers,
        min(proc_speed) AS low_speed,
        max(proc_speed) AS high_speed,
        if(low_speed = high_speed, 0, regr_slope(sale_price, proc_speed)) AS slope,
        avg(sale_price) - slope * avg(proc_speed) AS intercept
    FROM ({{usable_offers}})
    WHERE proc_speed > 0 AND proc_speed < 10 AND sale_price > 0
    GROUP BY make, model
)
SELECT
    * EXCLUDE (slope, intercept),
    intercept + slope * low_speed AS price_at_low,
    intercept + slope * high_speed AS price_at_high
FROM fits
