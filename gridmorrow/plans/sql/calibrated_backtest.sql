SELECT series_id, ts_utc, target_day, actual, bench, model, model_perfect_weather,
       model_cal, bench_cal, model_cal * (1 - half_width) AS lo, model_cal * (1 + half_width) AS hi
FROM backtest_forecasts
JOIN bias_correction USING (series_id, ts_utc, target_day)
JOIN conformal_half_widths USING (series_id, target_day)
JOIN series_config USING (series_id)
WHERE target_day >= backtest_start AND actual IS NOT NULL AND bench IS NOT NULL
