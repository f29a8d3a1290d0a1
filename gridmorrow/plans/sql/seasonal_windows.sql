WITH days AS (
    SELECT series_id,
           CASE WHEN day_local BETWEEN current_start AND current_end THEN 'current'
                WHEN day_local BETWEEN reference_start AND reference_end THEN 'reference'
           END AS period,
           day_local, avg(y_ratio) AS y_ratio, avg(temp_daymean) AS temp_daymean,
           avg(lag_d7_r) AS lag_d7_r, avg(morning_trend) AS morning_trend,
           avg(hdd) AS hdd, avg(cdd) AS cdd
    FROM build_features JOIN drift_windows USING (series_id)
    WHERE weather_view = 'observed'
    GROUP BY ALL
)
SELECT * FROM days WHERE COLUMNS(*) IS NOT NULL
