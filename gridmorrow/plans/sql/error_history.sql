WITH live AS (
    SELECT series_id, target_day, ts_utc, 'live' AS origin, actual, pred_raw, pred
    FROM freeze_actuals
    WHERE actual IS NOT NULL
)
SELECT * FROM live
UNION ALL
SELECT series_id, target_day, ts_utc, 'backtest', actual, model, model_cal
FROM calibrated_backtest ANTI JOIN live USING (series_id, target_day)
