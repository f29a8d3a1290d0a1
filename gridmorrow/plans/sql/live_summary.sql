SELECT series_id, count(*) AS n_days, min(target_day) AS first_day, max(target_day) AS last_day,
       avg(mape_model) AS mape_model, avg(mape_bench) AS mape_bench,
       avg(mape_bench_raw) AS mape_bench_raw, count(*) FILTER (model_wins) AS days_won,
       avg(model_wins::INTEGER) AS win_rate
FROM score_live
GROUP BY ALL
