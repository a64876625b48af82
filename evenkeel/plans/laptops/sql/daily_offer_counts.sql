WITH days AS (
    SELECT CAST(listed_at AS DATE) AS day FROM laptop_offers WHERE listed_at IS NOT NULL
), calendar AS (
    SELECT min(day) + CAST(unnest(range(max(day) - min(day) + 1)) AS INTEGER) AS listing_day
    FROM days
)
SELECT listing_day, count(day) AS n_offers
FROM calendar LEFT JOIN days ON day = listing_day
GROUP BY ALL
