WITH latest AS (
    SELECT series_id, max(ts_utc) FILTER (y IS NOT NULL) AS last_known
    FROM series_config LEFT JOIN stage_consumption USING (series_id)
    GROUP BY ALL
)
SELECT l.series_id, last_known, count(ts_utc) AS n_total, count(ts_utc) - count(y) AS n_missing,
       n_missing / nullif(n_total, 0) AS gap_ratio, 1000 * n_missing <= n_total AS passed
FROM latest l LEFT JOIN load_grid g ON g.series_id = l.series_id AND ts_utc <= last_known
GROUP BY l.series_id, last_known
