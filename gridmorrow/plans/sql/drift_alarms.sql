WITH numbered AS (
    SELECT *, check_day - row_number() OVER (PARTITION BY series_id ORDER BY check_day)::INTEGER AS stretch
    FROM drift_history JOIN last_full_days USING (series_id)
    WHERE retrain
)
SELECT series_id, min(check_day) AS first_day, max(check_day) AS last_day, count(*) AS n_days,
       count(*) FILTER (drift_share >= 0.5) AS days_drifted, count(*) FILTER (degraded) AS days_degraded,
       max(drift_share) AS peak_drift_share, max(mape_live / nullif(mape_backtest, 0)) AS peak_error_growth,
       bool_or(check_day = last_full_day) AS ongoing
FROM numbered
GROUP BY series_id, stretch
