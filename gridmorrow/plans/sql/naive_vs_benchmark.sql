SELECT series_id, year(day_local)::INTEGER AS local_year, count(*) AS n_rows,
       count(naive_d7) AS n_naive, count(bench) AS n_bench,
       100 * avg(abs(naive_d7 / y - 1)) AS mape_naive, 100 * avg(abs(bench / y - 1)) AS mape_bench,
       sqrt(avg((naive_d7 - y) ** 2)) AS rmse_naive, sqrt(avg((bench - y) ** 2)) AS rmse_bench
FROM load_grid JOIN naive_baselines USING (series_id, ts_utc, day_local)
WHERE y <> 0
GROUP BY ALL
