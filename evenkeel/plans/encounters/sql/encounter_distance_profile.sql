SELECT
    person_id,
    count(*) AS n_readings,
    min(approach_value) AS closest,
    median(approach_value) AS median_distance,
    avg(approach_value) AS avg_distance,
    list_avg(min(approach_value, 10)) AS avg_ten_closest
FROM ({{valid_encounters}})
GROUP BY ALL
