SELECT series_id, ts_utc, day_local, slot, y AS actual, lag_d7_r * level AS naive_d7,
       (lag_d7_r + lag_d14_r) / 2 * level AS seasonal_d7_d14
FROM load_features
