WITH shares AS (
    SELECT series_id, point, weight / sum(weight) OVER (PARTITION BY series_id) AS weight_share
    FROM weather_points
)
SELECT series_id, point, date_trunc('month', timezone('UTC', ts_utc))::DATE AS month_start,
       count(*) AS n_hours, count(*) FILTER (filled) AS n_filled,
       count(*) - count(temperature_2m) AS n_empty, avg(filled::INTEGER) AS filled_share,
       weight_share
FROM ingest_forecast_weather LEFT JOIN shares USING (series_id, point)
GROUP BY ALL
