SELECT series_id, hour(timezone(timezone, ts_utc))::INTEGER AS local_hour, count(*) AS n_rows,
       100 * avg(abs(model_cal / nullif(actual, 0) - 1)) AS mape_model,
       100 * avg(abs(bench_cal / nullif(actual, 0) - 1)) AS mape_bench
FROM scored_backtest JOIN series_config USING (series_id)
GROUP BY ALL
