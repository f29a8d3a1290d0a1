-- The measured half-hours outside abnormal periods, with the quantities that the load is regressed on.
WITH periods AS (
    SELECT series_id, unnest(exclude_from_training, recursive := true) FROM series_config
)
SELECT series_id, slot, y, temp_obs, greatest(15 - temp_obs, 0) AS heating,
       greatest(temp_obs - 20, 0) AS cooling, radiation_obs AS solar,
       (isodow(day_local) >= 6 OR is_holiday)::DOUBLE AS day_off
FROM build_mart m
WHERE y IS NOT NULL AND temp_obs IS NOT NULL AND radiation_obs IS NOT NULL
  AND NOT EXISTS (FROM periods p
                  WHERE p.series_id = m.series_id AND day_local BETWEEN start_day AND end_day)
