WITH windows AS (
    SELECT series_id, b.target_day AS error_day,
           abs(model_cal - actual) / abs(nullif(actual, 0)) AS error,
           b.target_day + unnest(range(2, 58))::INTEGER AS target_day
    FROM backtest_forecasts b JOIN bias_correction USING (series_id, ts_utc)
)
SELECT series_id, target_day, count(DISTINCT error_day) AS n_days, count(error) AS n_errors,
       if(n_days >= 14, quantile_cont(error, 0.8), NULL) AS half_width
FROM (SELECT DISTINCT series_id, target_day FROM backtest_forecasts)
LEFT JOIN windows USING (series_id, target_day)
GROUP BY series_id, target_day
