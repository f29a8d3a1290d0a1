SELECT CASE WHEN t <= -5 THEN 'cold_snap' WHEN t <= -2 THEN 'colder' WHEN t < 2 THEN 'steady'
            WHEN t < 5 THEN 'warmer' WHEN t >= 5 THEN 'warm_spell' ELSE 'unknown' END AS band,
       count(*) AS n_days, count(DISTINCT series_id) AS n_series,
       avg(mape_model_cal) AS mape_model, avg(mape_bench_cal) AS mape_bench,
       avg(model_wins::INTEGER) AS win_rate
FROM daily_errors
LEFT JOIN (SELECT *, round(temp_minus_level, 9) AS t FROM daily_temperatures)
USING (series_id, target_day)
GROUP BY ALL
