-- The most recently fetched row per point and hour.
SELECT *
FROM clean_observations
QUALIFY row_number() OVER (PARTITION BY series_id, point, ts_utc ORDER BY fetched_at DESC) = 1
