SELECT series_id, target_day, ts_utc AS peak_ts,
       strftime(timezone(timezone, ts_utc), '%H:%M') AS peak_local,
       pred AS peak_pred, lo, hi, model_version
FROM append_once LEFT JOIN series_config USING (series_id)
WHERE pred IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY series_id, target_day ORDER BY pred DESC, ts_utc) = 1
