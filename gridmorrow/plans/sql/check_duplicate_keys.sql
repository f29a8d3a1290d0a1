WITH keyed AS (
    SELECT 'stored_load' AS table_name, series_id, feed AS sub_key, ts_utc, y AS reading
    FROM ingest_consumption
    UNION ALL
    SELECT 'weather_observed', series_id, point, ts_utc, temperature_2m FROM clean_observations
    UNION ALL
    SELECT 'forecast_issues', series_id, target_day::VARCHAR, ts_utc, pred FROM forecast_issues
)
SELECT table_name, series_id, sub_key, ts_utc, count(*) AS n_rows,
       count(DISTINCT reading) AS n_values, n_values > 1 AS conflicting
FROM keyed
GROUP BY table_name, series_id, sub_key, ts_utc
HAVING count(*) > 1
