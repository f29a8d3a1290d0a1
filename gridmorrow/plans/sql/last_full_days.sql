-- The day before each series' latest day with a load.
SELECT series_id, max(day_local) - 1 AS last_full_day
FROM load_grid
WHERE y IS NOT NULL
GROUP BY ALL
