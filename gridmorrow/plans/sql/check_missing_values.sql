WITH history AS (
    SELECT *
    FROM build_mart
    QUALIFY ts_utc <= max(ts_utc) FILTER (y IS NOT NULL) OVER (PARTITION BY series_id)
), missing AS (
    SELECT series_id, column_name, ts_utc,
           epoch(ts_utc) / 1800
               - row_number() OVER (PARTITION BY series_id, column_name ORDER BY ts_utc) AS stretch
    FROM history
    UNPIVOT INCLUDE NULLS (reading FOR column_name IN (y, bench, temp_obs, temp_fc))
    WHERE reading IS NULL
)
SELECT series_id, column_name, min(ts_utc) AS first_ts, max(ts_utc) AS last_ts, count(*) AS half_hours
FROM missing
GROUP BY series_id, column_name, stretch
