WITH stacked AS (
    SELECT *, 'observed' AS weather_view, false AS patched FROM latest_observations
    UNION ALL BY NAME
    SELECT * RENAME (filled AS patched), 'forecast_d1' AS weather_view FROM ingest_forecast_weather
), used AS (
    SELECT *, sum(weight) OVER hour AS used_weight, count(*) OVER hour AS n_used,
           sum(if(patched, 0, weight)) OVER hour / total_weight AS clean_share
    FROM stacked
    JOIN weather_points USING (series_id, point)
    JOIN (SELECT series_id, count(*) AS n_points, sum(weight) AS total_weight
          FROM weather_points GROUP BY ALL) USING (series_id)
    WHERE temperature_2m IS NOT NULL
    WINDOW hour AS (PARTITION BY series_id, weather_view, ts_utc)
)
SELECT series_id, weather_view, ts_utc,
       weighted_avg(temperature_2m, if(patched AND round(clean_share, 9) >= 0.8, 0, weight)) AS temp,
       sum(cloud_cover * weight / used_weight) AS cloud,
       sum(shortwave_radiation * weight / used_weight) AS radiation,
       sum(wind_speed_10m * weight / used_weight) AS wind,
       clean_share, round(clean_share, 9) < 0.8 AS filled
FROM used
WHERE weather_view = 'forecast_d1' OR n_used = n_points
GROUP BY ALL
