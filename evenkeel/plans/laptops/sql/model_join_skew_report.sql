WITH counts AS (
    SELECT make, model, coalesce(l.n, 0) AS n_laptops, coalesce(o.n, 0) AS n_offers
    FROM (SELECT make, model, count(*) AS n FROM laptops GROUP BY ALL) AS l
    FULL JOIN (SELECT make, model, count(*) AS n FROM laptop_offers GROUP BY ALL) AS o
        USING (make, model)
    WHERE make IS NOT NULL AND model IS NOT NULL
)
SELECT
    *,
    n_laptops * n_offers AS n_pairs,
    n_laptops * n_offers / nullif(sum(n_laptops * n_offers) OVER (), 0) AS pair_share
FROM counts
