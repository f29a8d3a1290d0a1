SELECT g.series_id, g.ts_utc, g.day_local, g.slot, g.y, d.level,
       g.y / nullif(d.level, 0) AS y_ratio,
       s2.load / nullif(d.level, 0) AS lag_d2_r,
       s7.load / nullif(d.level, 0) AS lag_d7_r,
       s14.load / nullif(d.level, 0) AS lag_d14_r,
       d2.day_mean / nullif(d.level, 0) AS daymean_d2_r,
       d1.morning_mean / nullif(d.level, 0) AS morning_d1_r,
       d1.morning_mean / nullif(d8.morning_mean, 0) AS morning_trend
FROM load_grid g
JOIN daily_load_levels d ON d.series_id = g.series_id AND d.day_local = g.day_local
LEFT JOIN daily_load_levels d1 ON d1.series_id = g.series_id AND d1.day_local = g.day_local - 1
LEFT JOIN daily_load_levels d2 ON d2.series_id = g.series_id AND d2.day_local = g.day_local - 2
LEFT JOIN daily_load_levels d8 ON d8.series_id = g.series_id AND d8.day_local = g.day_local - 8
LEFT JOIN slot_loads s2
       ON s2.series_id = g.series_id AND s2.slot = g.slot AND s2.day_local = g.day_local - 2
LEFT JOIN slot_loads s7
       ON s7.series_id = g.series_id AND s7.slot = g.slot AND s7.day_local = g.day_local - 7
LEFT JOIN slot_loads s14
       ON s14.series_id = g.series_id AND s14.slot = g.slot AND s14.day_local = g.day_local - 14
