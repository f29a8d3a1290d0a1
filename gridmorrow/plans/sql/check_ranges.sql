WITH readings AS (
    SELECT series_id, unnest(['y', 'bench']) AS measure, ts_utc, unnest([y, bench]) AS bad_value,
           20000 AS low, 110000 AS high
    FROM stage_consumption
    UNION ALL
    SELECT series_id, if(weather_view = 'observed', 'temp_obs', 'temp_fc'), ts_utc, temp, -25, 45
    FROM national_weather
)
SELECT series_id, measure, ts_utc, bad_value, if(bad_value < low, 'below', 'above') AS side
FROM readings
WHERE round(bad_value, 9) NOT BETWEEN low AND high
