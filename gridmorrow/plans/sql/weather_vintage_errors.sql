WITH forecasts AS (
    SELECT series_id, point, ts_utc, 'day1' AS vintage, temperature_2m_previous_day1 AS forecast
    FROM weather_runs
    UNION SELECT series_id, point, ts_utc, 'day2', temperature_2m_previous_day2 FROM weather_runs
    UNION SELECT series_id, point, ts_utc, 'fallback', temperature_2m FROM weather_fallback
)
SELECT series_id, vintage,
       if(hour(timezone(timezone, ts_utc)) < 12, 'morning', 'afternoon') AS day_half,
       count(*) AS n_pairs, avg(forecast - temperature_2m) AS bias,
       avg(abs(forecast - temperature_2m)) AS mae,
       sqrt(avg((forecast - temperature_2m) ** 2)) AS rmse
FROM forecasts
JOIN latest_observations USING (series_id, point, ts_utc)
JOIN series_config USING (series_id)
WHERE isfinite(forecast - temperature_2m)
GROUP BY ALL
