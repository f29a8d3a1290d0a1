SELECT series_id, target_day, ts_utc,
       row_number() OVER (PARTITION BY series_id, target_day ORDER BY ts_utc)::INTEGER AS step_no,
       issued_at, model_version, round(pred, 1) AS pred, round(lo, 1) AS lo, round(hi, 1) AS hi,
       bench, actual
FROM append_once
QUALIFY target_day = max(target_day) OVER (PARTITION BY series_id)
