WITH last_written AS (
    SELECT series_id, feed, max(fetched_at) AS fetched_at
    FROM feed_refresh_log
    WHERE action = 'written'
    GROUP BY ALL
)
SELECT series_id, feed, fetched_at, ts_utc, y, bench, bench_d0
FROM typed_exports JOIN last_written USING (series_id, feed, fetched_at)
WHERE ts_utc IS NOT NULL
