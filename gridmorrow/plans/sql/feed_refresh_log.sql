WITH exports AS (
    SELECT series_id, feed, fetched_at, count(*) AS rows_in,
           count(*) - count(ts_utc) AS undated, count(y_text) - count(y) AS unreadable,
           max(ts_utc) AS max_ts
    FROM typed_exports
    GROUP BY ALL
), judged AS (
    SELECT *, CASE
        WHEN max_ts IS NULL OR feed NOT IN ('consolidated', 'realtime') THEN 'ignored'
        WHEN feed = 'consolidated' AND max_ts <= max(max_ts) OVER earlier THEN 'skipped'
        ELSE 'written' END AS action
    FROM exports
    WINDOW earlier AS (PARTITION BY series_id, feed ORDER BY fetched_at
                       ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
)
SELECT *, if(action = 'written', rows_in - undated, 0) AS rows_written
FROM judged
