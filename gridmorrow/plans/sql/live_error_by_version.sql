SELECT series_id, model_version, min(target_day) AS first_day, max(target_day) AS last_day,
       count(*) AS n_rows, 100 * avg(abs(pred_raw / actual - 1)) AS mape_raw,
       100 * avg(abs(pred / actual - 1)) AS mape_published,
       100 * avg(abs(bench / actual - 1)) AS mape_bench_raw
FROM freeze_actuals
WHERE actual <> 0 AND pred_raw + pred + bench IS NOT NULL
GROUP BY ALL
