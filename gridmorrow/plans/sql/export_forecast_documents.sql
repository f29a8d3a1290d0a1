SELECT series_id, target_day, issued_at, first(model_version ORDER BY ts_utc) AS model_version,
       count(*)::INTEGER AS n_slots,
       list({
           ts_utc: strftime(timezone('UTC', ts_utc), '%Y-%m-%dT%H:%M:%S+00:00'),
           pred: round(pred, 1), lo: round(lo, 1), hi: round(hi, 1), bench: bench, actual: actual
       } ORDER BY ts_utc) AS slots
FROM append_once
GROUP BY ALL
