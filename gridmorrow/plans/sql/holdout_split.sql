SELECT series_id, ts_utc, day_local, if(day_local > last_full_day - 56, 'holdout', 'train') AS role, y
FROM load_grid
JOIN last_full_days USING (series_id)
LEFT JOIN training_rows USING (series_id, ts_utc, day_local)
WHERE (y IS NOT NULL AND last_full_day - day_local BETWEEN 0 AND 55)
   OR (y_ratio IS NOT NULL AND last_full_day - day_local >= 57)
