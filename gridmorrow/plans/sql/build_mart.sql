WITH half_hourly AS (
    SELECT series_id, weather_view, ts_utc, temp, cloud, radiation, wind, filled
    FROM national_weather
    UNION ALL
    SELECT series_id, weather_view, ts_utc, (a.temp + b.temp) / 2, (a.cloud + b.cloud) / 2,
           (a.radiation + b.radiation) / 2, (a.wind + b.wind) / 2, a.filled OR b.filled
    FROM (SELECT * REPLACE (ts_utc + INTERVAL 30 MINUTE AS ts_utc) FROM national_weather) a
    FULL JOIN (SELECT * REPLACE (ts_utc - INTERVAL 30 MINUTE AS ts_utc) FROM national_weather) b
    USING (series_id, weather_view, ts_utc)
)
SELECT g.*,
       o.temp AS temp_obs, o.cloud AS cloud_obs, o.radiation AS radiation_obs, o.wind AS wind_obs,
       f.temp AS temp_fc, f.cloud AS cloud_fc, f.radiation AS radiation_fc, f.wind AS wind_fc,
       f.filled IS TRUE AS temp_fc_filled, is_holiday IS TRUE AS is_holiday, holiday_name,
       is_bridge IS TRUE AS is_bridge, ifnull(school_zones_off, 0) AS school_zones_off
FROM load_grid g
LEFT JOIN (FROM half_hourly WHERE weather_view = 'observed') o USING (series_id, ts_utc)
LEFT JOIN (FROM half_hourly WHERE weather_view = 'forecast_d1') f USING (series_id, ts_utc)
LEFT JOIN build_calendar USING (series_id, day_local)
