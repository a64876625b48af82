SELECT
    offer_id,
    cents // 12 AS monthly_cents,
    cents % 12 AS remaining_cents,
    abs(sale_price - 1000) AS budget_distance,
    greatest(sale_price - 1000, 0) / 1000 AS share_over_budget
FROM (SELECT *, TRY_CAST(floor(sale_price * 100 + 0.5) AS BIGINT) AS cents FROM laptop_offers)
WHERE isfinite(sale_price) AND sale_price > 0
