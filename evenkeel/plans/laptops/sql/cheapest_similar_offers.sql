WITH found AS (
    SELECT DISTINCT registration, offer_id, sale_price
    FROM ({{same_model_pairs}})
    WHERE distance <= 0.100000001e0 AND registration IS NOT NULL AND sale_price > 0
)
SELECT
    registration,
    CAST(row_number() OVER (PARTITION BY registration ORDER BY sale_price, offer_id) AS INTEGER)
        AS place,
    offer_id,
    sale_price
FROM found
QUALIFY place <= 3
