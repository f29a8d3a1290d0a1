SELECT series_id, target_day, count(*) AS n_rows,
       100 * avg(abs(model_cal / actual - 1)) AS mape_model_cal,
       100 * avg(abs(bench_cal / actual - 1)) AS mape_bench_cal,
       100 * avg(abs(model / actual - 1)) AS mape_model,
       100 * avg(abs(bench / actual - 1)) AS mape_bench,
       100 * avg(abs(naive_d7 / actual - 1)) AS mape_naive_d7,
       100 * avg(abs(seasonal_d7_d14 / actual - 1)) AS mape_seasonal_d7_d14,
       100 * avg(abs(model_perfect_weather / actual - 1)) AS mape_model_perfect_weather,
       round(mape_model_cal, 9) < round(mape_bench_cal, 9) AS model_wins,
       round(mape_model, 9) < round(mape_bench, 9) AS model_wins_raw
FROM scored_backtest
WHERE actual <> 0
  AND model_cal + bench_cal + model + bench + naive_d7 + seasonal_d7_d14 + model_perfect_weather
      IS NOT NULL
GROUP BY series_id, target_day
HAVING count(*) >= 46
