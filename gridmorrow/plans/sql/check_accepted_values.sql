WITH unknown AS (
    SELECT series_id, 'load_feed.feed' AS column_name, feed AS bad_value
    FROM load_feed WHERE feed NOT IN ('consolidated', 'realtime')
    UNION ALL
    SELECT series_id, 'forecast_issues.actual_source', actual_source
    FROM forecast_issues WHERE actual_source NOT IN ('consolidated', 'realtime')
    UNION ALL
    SELECT series_id, 'weather_observed.point', point
    FROM weather_observed ANTI JOIN weather_points USING (series_id, point)
)
SELECT *, count(*) AS n_rows FROM unknown GROUP BY ALL
