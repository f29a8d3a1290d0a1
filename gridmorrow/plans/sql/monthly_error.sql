WITH days AS (
    SELECT series_id, target_day, date_trunc('month', target_day)::DATE AS month_start,
           100 * avg(abs(model_cal / nullif(actual, 0) - 1)) AS of_model,
           100 * avg(abs(bench_cal / nullif(actual, 0) - 1)) AS of_bench
    FROM scored_backtest
    GROUP BY ALL
), months AS (
    SELECT series_id, unnest(
        generate_series(min(month_start), max(month_start), INTERVAL 1 MONTH)
    )::DATE AS month_start
    FROM days
    GROUP BY series_id
)
SELECT series_id, month_start, count(target_day) AS n_days,
       avg(of_model) AS mape_model, avg(of_bench) AS mape_bench
FROM months LEFT JOIN days USING (series_id, month_start)
GROUP BY ALL
