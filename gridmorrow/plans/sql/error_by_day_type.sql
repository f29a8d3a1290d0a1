WITH typed AS (
    SELECT e.*, unnest(['calendar', 'week']) AS split, unnest([
        CASE WHEN is_holiday THEN 'holiday' WHEN is_bridge THEN 'bridge'
             WHEN strftime(target_day, '%m-%d') NOT BETWEEN '01-02' AND '12-23' THEN 'christmas'
             ELSE 'ordinary' END,
        if(isodow(target_day) >= 6, 'weekend', 'weekday')
    ]) AS day_type
    FROM daily_errors e
    LEFT JOIN build_calendar c ON c.series_id = e.series_id AND day_local = target_day
)
SELECT series_id, split, day_type, count(*) AS n_days, count(*) FILTER (model_wins) AS days_won,
       avg(model_wins::INTEGER) AS win_rate,
       avg(mape_model_cal) AS mape_model, avg(mape_bench_cal) AS mape_bench
FROM typed
GROUP BY ALL
