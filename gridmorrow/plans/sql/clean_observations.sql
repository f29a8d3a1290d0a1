-- Every measured row, with NaN read as null.
SELECT series_id, point, ts_utc, fetched_at,
       if(isnan(temperature_2m), NULL, temperature_2m) AS temperature_2m,
       if(isnan(cloud_cover), NULL, cloud_cover) AS cloud_cover,
       if(isnan(shortwave_radiation), NULL, shortwave_radiation) AS shortwave_radiation,
       if(isnan(wind_speed_10m), NULL, wind_speed_10m) AS wind_speed_10m
FROM weather_observed
