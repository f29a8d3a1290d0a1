WITH days AS (
    SELECT series_id, day_local, sum(n_rows)::BIGINT AS half_hours, sum(n_loads)::BIGINT AS n_known,
           avg(load) FILTER (slot NOT IN (4, 5)) AS day_mean,
           avg(load) FILTER (slot BETWEEN 12 AND 22) AS morning_mean
    FROM slot_loads
    GROUP BY ALL
)
SELECT *, (SELECT if(count(day_mean) >= 5, avg(day_mean), NULL) FROM days past
           WHERE past.series_id = days.series_id
             AND days.day_local - past.day_local BETWEEN 2 AND 8) AS level
FROM days
