WITH periods AS (
    SELECT series_id, unnest(exclude_from_training, recursive := true) FROM series_config
)
SELECT series_id, ts_utc, day_local, slot, y_ratio, lag_d7_r, level
FROM load_features f
WHERE y_ratio IS NOT NULL AND lag_d7_r IS NOT NULL AND level IS NOT NULL
  AND NOT EXISTS (FROM periods p
                  WHERE p.series_id = f.series_id AND day_local BETWEEN start_day AND end_day)
