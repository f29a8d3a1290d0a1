WITH known AS (
    SELECT * FROM typed_exports WHERE feed IN ('consolidated', 'realtime')
), loads AS (
    SELECT DISTINCT ON (series_id, ts_utc) series_id, ts_utc, y, feed
    FROM known WHERE y IS NOT NULL ORDER BY fetched_at, feed, y DESC
), benchmarks AS (
    SELECT DISTINCT ON (series_id, ts_utc) series_id, ts_utc, bench AS first_bench
    FROM known WHERE bench IS NOT NULL ORDER BY fetched_at, feed, bench DESC
)
SELECT j.* REPLACE (
    coalesce(bench, first_bench) AS bench,
    coalesce(actual, y) AS actual,
    if(actual IS NULL AND y IS NOT NULL, feed, actual_source) AS actual_source
)
FROM append_once j
LEFT JOIN loads USING (series_id, ts_utc)
LEFT JOIN benchmarks USING (series_id, ts_utc)
