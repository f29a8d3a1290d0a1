WITH paired AS (
    SELECT series_id, point, ts_utc, temperature_2m AS fresher,
           if(hour(timezone(timezone, ts_utc)) < 12,
              temperature_2m_previous_day1, temperature_2m_previous_day2) AS archived
    FROM (SELECT DISTINCT * FROM weather_runs)
    FULL JOIN (SELECT DISTINCT * FROM weather_fallback) USING (series_id, point, ts_utc)
    JOIN series_config USING (series_id)
)
SELECT series_id, point, ts_utc,
       CASE WHEN isfinite(archived) THEN archived WHEN isfinite(fresher) THEN fresher
       END AS temperature_2m,
       isfinite(archived) IS NOT TRUE AS filled
FROM paired
