WITH days AS (
    SELECT DISTINCT series_id, day_local, (is_holiday IS TRUE)::INTEGER AS is_holiday,
           (is_bridge IS TRUE)::INTEGER AS is_bridge, ifnull(school_zones_off, 0) AS zones_off
    FROM load_grid LEFT JOIN build_calendar USING (series_id, day_local)
)
SELECT series_id, day_local, (isodow(day_local) - 1)::INTEGER AS dow,
       month(day_local)::INTEGER AS month,
       sin(2 * pi() * dayofyear(day_local) / 365.25) AS doy_sin,
       cos(2 * pi() * dayofyear(day_local) / 365.25) AS doy_cos,
       (isodow(day_local) >= 6)::INTEGER AS is_weekend, is_holiday, is_bridge,
       zones_off AS school_zones_off,
       lead(is_holiday, 1, 0) OVER w AS holiday_eve, lag(is_holiday, 1, 0) OVER w AS holiday_after,
       (strftime(day_local, '%m-%d') NOT BETWEEN '01-02' AND '12-23')::INTEGER AS xmas_period
FROM days
WINDOW w AS (PARTITION BY series_id ORDER BY day_local)
