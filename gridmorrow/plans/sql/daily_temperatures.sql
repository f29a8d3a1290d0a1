-- Each local day's measured mean temperature, and its swing from the week that sets the level.
SELECT DISTINCT series_id, day_local AS target_day, temp_daymean, temp_minus_level
FROM temperature_features JOIN load_grid USING (series_id, ts_utc)
WHERE weather_view = 'observed'
