WITH tainted AS (
    SELECT series_id, target_day
    FROM calibrated_backtest JOIN build_mart USING (series_id, ts_utc)
    WHERE temp_fc_filled
)
SELECT series_id, ts_utc, target_day, b.actual, model_cal, bench_cal, model, bench,
       naive_d7, seasonal_d7_d14, model_perfect_weather, lo, hi
FROM calibrated_backtest b
LEFT JOIN naive_baselines USING (series_id, ts_utc)
ANTI JOIN tainted USING (series_id, target_day)
