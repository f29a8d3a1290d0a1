WITH fetches AS (
    SELECT series_id, ts_utc, max(fetched_at) AS last_fetched_at
    FROM latest_observations JOIN weather_points USING (series_id, point)
    GROUP BY ALL
)
SELECT series_id, ts_utc, temp, cloud, radiation, wind, last_fetched_at
FROM national_weather JOIN fetches USING (series_id, ts_utc)
WHERE weather_view = 'observed'
