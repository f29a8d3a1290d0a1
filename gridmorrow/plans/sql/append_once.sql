SELECT DISTINCT series_id, target_day, ts_utc, issued_at, model_version,
       pred_raw, pred, lo, hi, bench, actual, actual_source
FROM forecast_issues
QUALIFY issued_at = min(issued_at) OVER (PARTITION BY series_id, target_day)
