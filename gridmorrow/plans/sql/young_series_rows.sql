-- The half-hours that get a cold-start forecast, with all their columns but the forecast itself.
WITH levels AS (
    SELECT series_id, seen_on AS day_local, count(day_mean) AS n_days, avg(day_mean) AS start_level
    FROM (SELECT *, day_local + unnest(range(2, 9))::INTEGER AS seen_on FROM daily_load_levels)
    GROUP BY series_id, seen_on
)
SELECT series_id, ts_utc, day_local, n_days, start_level, actual, naive_d7
FROM naive_baselines JOIN levels USING (series_id, day_local)
WHERE day_local BETWEEN '2025-11-25' AND '2026-01-21' AND start_level != 0
  AND series_id NOT IN (SELECT series_id FROM training_rows WHERE day_local <= '2025-11-23')
