WITH viewed AS (
    SELECT series_id, ts_utc, day_local, slot, coalesce(temp_obs, temp_fc) AS past,
           unnest(['observed', 'forecast']) AS weather_view, unnest([temp_obs, temp_fc]) AS temp
    FROM build_mart
), days AS (
    SELECT series_id, weather_view, day_local,
           avg(temp) AS temp_daymean, min(temp) AS temp_daymin, max(temp) AS temp_daymax,
           lag(if(weather_view = 'forecast', avg(temp), avg(past))) OVER w AS temp_d1_mean,
           lag(avg(past), 2) OVER w AS temp_d2_mean,
           if(count(avg(past)) OVER week >= 5, avg(avg(past)) OVER week, NULL) AS week_mean
    FROM viewed
    GROUP BY series_id, weather_view, day_local
    WINDOW w AS (PARTITION BY series_id, weather_view ORDER BY day_local),
           week AS (PARTITION BY series_id, weather_view ORDER BY day_local
                    ROWS BETWEEN 8 PRECEDING AND 2 PRECEDING)
), week_ago AS (
    SELECT series_id, weather_view, day_local + 7 AS day_local, slot, avg(past) AS past_d7
    FROM viewed
    GROUP BY ALL
)
SELECT series_id, weather_view, ts_utc, temp, temp_daymean, temp_daymin, temp_daymax,
       if(temp > 15, 0, 15 - temp) AS hdd, if(temp < 20, 0, temp - 20) AS cdd,
       temp_d1_mean, temp_d2_mean, temp - past_d7 AS temp_minus_d7,
       temp_daymean - week_mean AS temp_minus_level
FROM viewed
JOIN days USING (series_id, weather_view, day_local)
LEFT JOIN week_ago USING (series_id, weather_view, day_local, slot)
