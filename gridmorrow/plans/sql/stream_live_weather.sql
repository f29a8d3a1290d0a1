SELECT series_id, point, ts_utc, issued_at,
       temperature_2m, cloud_cover, shortwave_radiation, wind_speed_10m,
       count(*) OVER hour AS n_snapshots
FROM archive_live_snapshots
WINDOW hour AS (PARTITION BY series_id, point, ts_utc)
QUALIFY issued_at = max(issued_at) OVER hour
