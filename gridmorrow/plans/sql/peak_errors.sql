WITH peaks AS (
    SELECT series_id, target_day, count(*) AS n_rows,
           first(ts_utc ORDER BY actual DESC, ts_utc) AS peak_ts, max(actual) AS peak_load,
           first(ts_utc ORDER BY model_cal DESC, ts_utc) AS model_ts, max(model_cal) AS model_peak,
           first(ts_utc ORDER BY bench_cal DESC, ts_utc) AS bench_ts, max(bench_cal) AS bench_peak
    FROM calibrated_backtest
    WHERE model_cal IS NOT NULL AND bench_cal IS NOT NULL
    GROUP BY ALL
)
SELECT series_id, target_day, n_rows, peak_ts, peak_load,
       100 * (model_peak - peak_load) / abs(nullif(peak_load, 0)) AS model_error_pct,
       date_sub('minute', peak_ts, model_ts)::INTEGER AS model_minutes_late,
       100 * (bench_peak - peak_load) / abs(nullif(peak_load, 0)) AS bench_error_pct,
       date_sub('minute', peak_ts, bench_ts)::INTEGER AS bench_minutes_late
FROM peaks
WHERE n_rows >= 46
