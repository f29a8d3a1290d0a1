WITH last_written AS (
    SELECT series_id, feed, max(fetched_at) AS fetched_at
    FROM feed_refresh_log
    WHERE action = 'written' AND fetched_at < TIMESTAMPTZ '2026-01-20 00:00:00+00'
    GROUP BY ALL
), yesterday AS (
    SELECT series_id, ts_utc, y, bench, bench_d0, feed AS source
    FROM typed_exports
    JOIN last_written USING (series_id, feed, fetched_at)
    JOIN series_config USING (series_id)
    WHERE epoch_us(ts_utc) % 1800000000 = 0 AND timezone('UTC', ts_utc) >= history_start
    QUALIFY row_number() OVER (
        PARTITION BY series_id, ts_utc
        ORDER BY y IS NULL, feed, y DESC NULLS LAST, bench DESC NULLS LAST, bench_d0 DESC NULLS LAST
    ) = 1
)
SELECT series_id, ts_utc,
       CASE WHEN o.source IS NULL THEN 'inserted' WHEN n.source IS NULL THEN 'deleted'
            ELSE 'updated' END AS change_type,
       o.y AS old_y, n.y AS new_y, o.bench AS old_bench, n.bench AS new_bench,
       o.bench_d0 AS old_bench_d0, n.bench_d0 AS new_bench_d0,
       o.source AS old_source, n.source AS new_source
FROM yesterday o FULL JOIN stage_consumption n USING (series_id, ts_utc)
WHERE o.y IS DISTINCT FROM n.y OR o.bench IS DISTINCT FROM n.bench
   OR o.bench_d0 IS DISTINCT FROM n.bench_d0 OR o.source IS DISTINCT FROM n.source
