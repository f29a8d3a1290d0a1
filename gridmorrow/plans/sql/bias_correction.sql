WITH windows AS (
    SELECT *, target_day + unnest(range(2, 30))::INTEGER AS seen_on FROM backtest_forecasts
), biases AS (
    SELECT series_id, seen_on AS target_day,
           median((model - actual) / abs(nullif(actual, 0))) AS of_model,
           median((bench - actual) / abs(nullif(actual, 0))) AS of_bench
    FROM windows
    GROUP BY series_id, seen_on
    HAVING count(DISTINCT windows.target_day) >= 14
)
SELECT series_id, ts_utc, target_day,
       ifnull(of_model, 0) AS model_bias, ifnull(of_bench, 0) AS bench_bias,
       model / nullif(1 + model_bias, 0) AS model_cal, bench / nullif(1 + bench_bias, 0) AS bench_cal
FROM backtest_forecasts LEFT JOIN biases USING (series_id, target_day)
