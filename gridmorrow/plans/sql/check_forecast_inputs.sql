SELECT series_id, count(ts_utc) AS n_rows,
       1 - count(level) / nullif(n_rows, 0) AS missing_level,
       1 - count(lag_d2_r) / nullif(n_rows, 0) AS missing_lag_d2_r,
       1 - count(morning_d1_r) / nullif(n_rows, 0) AS missing_morning_d1_r,
       1 - count(temp_fc) / nullif(n_rows, 0) AS missing_temp,
       CASE WHEN n_rows < 46 THEN 'error'
            WHEN count(level + lag_d2_r + morning_d1_r + temp_fc) < n_rows THEN 'warning'
            ELSE 'ok' END AS status
FROM series_config
LEFT JOIN (FROM load_features JOIN overlay_live_forecast USING (series_id, ts_utc, day_local)
           WHERE day_local = DATE '2026-01-21') USING (series_id)
GROUP BY series_id
