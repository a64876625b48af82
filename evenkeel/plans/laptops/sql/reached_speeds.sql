SELECT
    * EXCLUDE (stocked_at),
    unnest(list_distinct([proc_speed, proc_speed - 0.1e0, proc_speed + 0.1e0])) AS reached_speed
FROM ({{usable_laptops}})
