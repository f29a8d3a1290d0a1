-- The half-hourly grid of every series, with local time and the staged load.
WITH spans AS (
    SELECT series_id, timezone, timezone('UTC', history_start::TIMESTAMP) AS first_ts,
           greatest(max(ts_utc), TIMESTAMPTZ '2026-01-22 23:30:00+00') AS last_ts
    FROM series_config LEFT JOIN stage_consumption USING (series_id)
    GROUP BY ALL
), instants AS (
    SELECT *, unnest(generate_series(first_ts, last_ts, INTERVAL 30 MINUTE)) AS ts_utc FROM spans
)
SELECT series_id, ts_utc, timezone(timezone, ts_utc) AS ts_local, ts_local::DATE AS day_local,
       (2 * hour(ts_local) + minute(ts_local) // 30)::INTEGER AS slot, y, bench, bench_d0, source
FROM instants LEFT JOIN stage_consumption USING (series_id, ts_utc)
