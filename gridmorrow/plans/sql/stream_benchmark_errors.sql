WITH first_seen AS (
    SELECT series_id, ts_utc,
           first(y ORDER BY fetched_at, y DESC) FILTER (y IS NOT NULL) AS actual,
           first(bench ORDER BY fetched_at, bench DESC) FILTER (bench IS NOT NULL) AS forecast
    FROM typed_exports
    WHERE feed = 'realtime' AND epoch_us(ts_utc) % 1800000000 = 0
    GROUP BY ALL
)
SELECT series_id, timezone(timezone, ts_utc)::DATE AS day_local, count(*) AS n_rows,
       100 * avg(abs(forecast / actual - 1)) AS mape,
       100 * avg((forecast - actual) / abs(actual)) AS bias, count(*) >= 46 AS complete
FROM first_seen JOIN series_config USING (series_id)
WHERE forecast IS NOT NULL AND actual <> 0
GROUP BY ALL
