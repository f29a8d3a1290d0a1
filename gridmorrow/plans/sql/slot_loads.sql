-- The mean load of each local slot, in which a repeated autumn slot counts once.
SELECT series_id, day_local, slot, avg(y) AS load, count(*) AS n_rows, count(y) AS n_loads
FROM load_grid
GROUP BY ALL
