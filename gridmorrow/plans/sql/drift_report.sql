WITH signals AS (
    SELECT *,
           (SELECT avg(drifted::INTEGER) FROM ks_drift k WHERE k.series_id = w.series_id
           ) AS drift_share,
           (SELECT 100 * avg(abs(pred / nullif(actual, 0) - 1)) FROM freeze_actuals j
            WHERE j.series_id = w.series_id AND actual IS NOT NULL
              AND target_day BETWEEN current_start AND current_end
            HAVING count(DISTINCT target_day) >= 14) AS mape_live,
           (SELECT 100 * avg(abs(model / nullif(actual, 0) - 1)) FROM calibrated_backtest b
            WHERE b.series_id = w.series_id AND target_day BETWEEN reference_start AND reference_end
            HAVING count(DISTINCT target_day) >= 14) AS mape_backtest
    FROM drift_windows w
)
SELECT *, (mape_live > 1.25 * mape_backtest) IS TRUE AS degraded,
       (degraded OR drift_share >= 0.5) IS TRUE AS retrain
FROM signals
