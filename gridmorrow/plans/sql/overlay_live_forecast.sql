SELECT series_id, ts_utc, day_local, slot, y, temp_obs,
       if(issued_at IS NULL, temp_fc, temp) AS temp_fc,
       if(issued_at IS NULL, cloud_fc, cloud) AS cloud_fc,
       if(issued_at IS NULL, radiation_fc, radiation) AS radiation_fc,
       if(issued_at IS NULL, wind_fc, wind) AS wind_fc,
       issued_at IS NOT NULL AS overlaid
FROM build_mart LEFT JOIN live_weather_halfhourly USING (series_id, ts_utc)
