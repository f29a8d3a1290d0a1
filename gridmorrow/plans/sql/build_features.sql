SELECT series_id, weather_view, ts_utc, day_local, y, level, y_ratio, slot,
       c.* EXCLUDE (series_id, day_local),
       lag_d2_r, lag_d7_r, lag_d14_r, daymean_d2_r, morning_d1_r, morning_trend,
       t.* EXCLUDE (series_id, weather_view, ts_utc)
FROM load_features
JOIN calendar_features c USING (series_id, day_local)
JOIN temperature_features t USING (series_id, ts_utc)
