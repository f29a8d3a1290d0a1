WITH long AS (
    SELECT series_id, issued_at, ts_utc, weight,
           unnest(['temp', 'cloud', 'radiation', 'wind']) AS name,
           unnest([temperature_2m, cloud_cover, shortwave_radiation, wind_speed_10m]) AS reading
    FROM (FROM archive_live_snapshots
          QUALIFY issued_at = max(issued_at) OVER (PARTITION BY series_id))
    LEFT JOIN weather_points USING (series_id, point)
), known AS (
    SELECT series_id, name, ts_utc, weighted_avg(reading, weight) AS mean
    FROM long
    GROUP BY ALL
    HAVING bool_and(reading IS NOT NULL AND weight IS NOT NULL)
), filled AS (
    SELECT * FROM known
    UNION ALL
    SELECT series_id, name, ts_utc + INTERVAL 30 MINUTE,
           mean + ifnull((lead(mean) OVER w - mean) * 1800
                         / (epoch(lead(ts_utc) OVER w) - epoch(ts_utc)), 0)
    FROM known
    WINDOW w AS (PARTITION BY series_id, name ORDER BY ts_utc)
), steps AS (
    SELECT series_id, issued_at,
           unnest(generate_series(min(ts_utc), max(ts_utc), INTERVAL 30 MINUTE)) AS ts_utc
    FROM long
    GROUP BY series_id, issued_at
)
SELECT series_id, ts_utc, issued_at,
       max(mean) FILTER (name = 'temp') AS temp, max(mean) FILTER (name = 'cloud') AS cloud,
       max(mean) FILTER (name = 'radiation') AS radiation, max(mean) FILTER (name = 'wind') AS wind
FROM steps LEFT JOIN filled USING (series_id, ts_utc)
GROUP BY ALL
