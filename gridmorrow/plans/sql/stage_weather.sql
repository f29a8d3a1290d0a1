SELECT 'observed' AS weather_view, * EXCLUDE (fetched_at), false AS filled FROM latest_observations
UNION ALL BY NAME
SELECT 'forecast_d1' AS weather_view, * FROM ingest_forecast_weather
