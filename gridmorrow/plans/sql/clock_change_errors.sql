WITH measured AS (
    -- The lengths in hours of the target day and of the eight days before it.
    SELECT *, [
        (epoch(timezone(timezone, (target_day - ago::INTEGER + 1)::TIMESTAMP))
         - epoch(timezone(timezone, (target_day - ago::INTEGER)::TIMESTAMP))) / 3600
        FOR ago IN range(9)
    ] AS hours
    FROM daily_errors JOIN series_config USING (series_id)
)
SELECT timezone,
       CASE WHEN hours[1] < 24 THEN 'short_day' WHEN hours[1] > 24 THEN 'long_day'
            WHEN hours[2] <> 24 THEN 'day_after'
            WHEN list_min(hours) < 24 OR list_max(hours) > 24 THEN 'week_after'
            ELSE 'other' END AS day_type,
       count(*) AS n_days, avg(mape_model_cal) AS mape_model, avg(mape_bench_cal) AS mape_bench,
       avg(model_wins::INTEGER) AS win_rate
FROM measured
GROUP BY ALL
