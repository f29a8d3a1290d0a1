WITH spans AS (
    SELECT series_id, min(target_day) AS first_day, max(target_day) AS last_day,
           count(*) AS half_hours, count(DISTINCT target_day) AS days_kept,
           100 * avg((bench - actual) / abs(nullif(actual, 0))) AS bench_bias,
           avg((actual BETWEEN lo AND hi)::INTEGER) AS coverage
    FROM scored_backtest
    GROUP BY ALL
), calibrated AS (
    SELECT series_id, count(DISTINCT target_day) AS all_days FROM calibrated_backtest GROUP BY ALL
), duels AS (
    SELECT series_id, count(*) AS fought, count(*) FILTER (model_wins) AS won,
           avg(model_wins_raw::INTEGER) AS win_rate_raw
    FROM daily_errors
    GROUP BY ALL
), accuracy AS (
    SELECT series_id, map_from_entries(list((forecast, mape))) AS mape,
           map_from_entries(list((forecast, rmse))) AS rmse
    FROM forecast_accuracy
    GROUP BY ALL
)
SELECT series_id, first_day, last_day, half_hours, all_days - days_kept AS days_excluded,
       ifnull(fought, 0) AS n_days, ifnull(won, 0) AS days_won, won / fought AS win_rate,
       win_rate_raw, bench_bias, coverage,
       mape['model_cal'] AS mape_model_cal, rmse['model_cal'] AS rmse_model_cal,
       mape['bench_cal'] AS mape_bench_cal, rmse['bench_cal'] AS rmse_bench_cal,
       mape['model'] AS mape_model, rmse['model'] AS rmse_model,
       mape['bench'] AS mape_bench, rmse['bench'] AS rmse_bench,
       mape['naive_d7'] AS mape_naive_d7, rmse['naive_d7'] AS rmse_naive_d7,
       mape['seasonal_d7_d14'] AS mape_seasonal_d7_d14,
       rmse['seasonal_d7_d14'] AS rmse_seasonal_d7_d14,
       mape['model_perfect_weather'] AS mape_model_perfect_weather,
       rmse['model_perfect_weather'] AS rmse_model_perfect_weather
FROM spans
JOIN calibrated USING (series_id)
JOIN accuracy USING (series_id)
LEFT JOIN duels USING (series_id)
