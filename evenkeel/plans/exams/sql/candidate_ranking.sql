SELECT
    candidate_id,
    best_score,
    rank() OVER (ORDER BY best_score DESC) AS place,
    100 * cume_dist() OVER (ORDER BY best_score) AS percentile
FROM ({{registered_best_scores}})
