-- The bounds of each series' last four weeks, and of the same dates a year earlier.
SELECT series_id, last_full_day - 27 AS current_start, last_full_day AS current_end,
       (current_start - INTERVAL 1 YEAR)::DATE AS reference_start,
       (current_end - INTERVAL 1 YEAR)::DATE AS reference_end
FROM last_full_days
