SELECT series_id, date_trunc('month', target_day)::DATE AS month_start, count(*) AS n_rows,
       median(100 * (y - actual) / abs(actual)) AS median_revision,
       100 * avg(abs(pred / actual - 1)) AS mape_frozen, 100 * avg(abs(pred / y - 1)) AS mape_revised
FROM append_once JOIN stage_consumption USING (series_id, ts_utc)
WHERE actual_source = 'realtime' AND source = 'consolidated'
  AND pred IS NOT NULL AND actual <> 0 AND y <> 0
GROUP BY ALL
