WITH RECURSIVE passes(make, model, n_all, n_before, kept) AS (
    SELECT make, model, count(*), CAST(0 AS BIGINT), list(sale_price)
    FROM ({{priced_offers}})
    GROUP BY make, model
    UNION ALL
    SELECT make, model, n_all, len(kept), [p FOR p IN kept IF abs(p - mean) <= 3 * spread + 1e-6]
    FROM (SELECT *, list_avg(kept) AS mean, list_stddev_pop(kept) AS spread FROM passes)
    WHERE len(kept) != n_before
)
SELECT make, model, len(kept) AS n_kept, n_all - len(kept) AS n_dropped, list_avg(kept) AS avg_price
FROM passes
WHERE len(kept) = n_before
