WITH usable AS (
    SELECT series_id, target_day, target_day + unnest(range(2, 58))::INTEGER AS seen_on,
           (model_cal - actual) / abs(actual) AS a, (bench_cal - actual) / abs(actual) AS b
    FROM calibrated_backtest
    WHERE actual != 0 AND model_cal IS NOT NULL AND bench_cal IS NOT NULL
), weights AS (
    SELECT series_id, seen_on AS target_day, count(DISTINCT usable.target_day) AS days_seen,
           if(days_seen >= 14 AND avg((a - b) ^ 2) >= 1e-12,
              least(greatest(sum(b * (b - a)) / sum((a - b) ^ 2), 0), 1), NULL) AS best
    FROM usable
    GROUP BY series_id, seen_on
)
SELECT series_id, ts_utc, target_day, actual, model_cal, bench_cal,
       ifnull(days_seen, 0) AS n_days, ifnull(best, 0.5) AS weight,
       coalesce(weight * model_cal + (1 - weight) * bench_cal, model_cal, bench_cal) AS blend
FROM calibrated_backtest LEFT JOIN weights USING (series_id, target_day)
