WITH seen AS (
    SELECT *, year(timezone('UTC', ts_utc))::INTEGER AS utc_year
    FROM (
        SELECT *, unnest([DATE '2024-12-20', DATE '2025-01-15', DATE '2026-01-20']) AS written_on
        FROM clean_observations
    )
    WHERE timezone('UTC', greatest(fetched_at, ts_utc))::DATE <= written_on
    QUALIFY row_number() OVER (
        PARTITION BY written_on, series_id, point, ts_utc ORDER BY fetched_at DESC
    ) = 1
), written AS (
    SELECT *
    FROM seen
    QUALIFY written_on = min(written_on) OVER (PARTITION BY series_id, utc_year)
         OR utc_year = year(written_on)
         OR (month(written_on) = 1 AND utc_year = year(written_on) - 1)
)
SELECT series_id, point, ts_utc, utc_year,
       temperature_2m, cloud_cover, shortwave_radiation, wind_speed_10m, written_on
FROM written
QUALIFY written_on = max(written_on) OVER (PARTITION BY series_id, utc_year)
