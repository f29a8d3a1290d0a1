WITH due AS (
    SELECT series_id, timezone, unnest(generate_series(
        min(target_day), greatest(max(target_day), DATE '2026-01-20'), INTERVAL 1 DAY
    )) AS midnight
    FROM append_once JOIN series_config USING (series_id)
    GROUP BY series_id, timezone
), days AS (
    SELECT d.series_id, midnight::DATE AS target_day,
           timezone(timezone, midnight - INTERVAL 12 HOUR) AS cutoff,
           any_value(issued_at) AS issued_at, count(pred) AS n_forecasts,
           date_sub('minute', timezone(timezone, midnight),
                    timezone(timezone, midnight + INTERVAL 1 DAY)) // 30 AS n_expected
    FROM due d LEFT JOIN append_once j ON j.series_id = d.series_id AND j.target_day = midnight
    GROUP BY d.series_id, timezone, midnight
)
SELECT *, CASE WHEN issued_at IS NULL THEN 'missed' WHEN issued_at > cutoff THEN 'late'
               WHEN n_forecasts < n_expected THEN 'incomplete' ELSE 'on_time' END AS status
FROM days
