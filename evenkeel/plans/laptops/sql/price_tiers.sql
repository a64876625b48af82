WITH RECURSIVE steps(step, tier, n_offers, centre, min_price, max_price) AS (
    SELECT 0, n::INTEGER, 0::BIGINT, n * 500e0, NULL::DOUBLE, NULL::DOUBLE FROM range(1, 5) AS t(n)
    UNION ALL (
        WITH assigned AS (
            SELECT min((abs(sale_price - centre), tier))[2] AS tier, sale_price
            FROM laptop_offers, steps
            WHERE isfinite(sale_price) AND sale_price > 0
            GROUP BY offer_id, sale_price
        )
        SELECT
            step + 1,
            tier,
            count(sale_price),
            coalesce(avg(sale_price), centre),
            min(sale_price),
            max(sale_price)
        FROM steps LEFT JOIN assigned USING (tier)
        WHERE step < 20
        GROUP BY step, tier, centre
    )
)
SELECT * EXCLUDE (step) FROM steps WHERE step = 20
