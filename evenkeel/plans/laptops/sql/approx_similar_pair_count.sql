SELECT
    (SELECT count(*) FROM ({{usable_laptops}})) AS n_laptops,
    (SELECT count(*) FROM ({{usable_offers}})) AS n_offers,
    count(*) AS model_pairs,
    count(*) FILTER (distance <= 0.100000001e0) AS similar_pairs
FROM ({{same_model_pairs}})
