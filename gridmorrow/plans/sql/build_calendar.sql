WITH easter AS (
    -- The anonymous Gregorian computus of 1876.
    SELECT y, y % 19 AS a, y // 100 AS b, y % 100 AS c,
           (19 * a + b - b // 4 - (b - (b + 8) // 25 + 1) // 3 + 15) % 30 AS h,
           (32 + 2 * (b % 4) + 2 * (c // 4) - h - c % 4) % 7 AS l,
           h + l - 7 * ((a + 11 * h + 22 * l) // 451) + 114 AS n,
           make_date(y, n // 31, n % 31 + 1) AS sunday
    FROM range(1990, 2030) years(y)
), holidays AS (
    SELECT holidays_code,
           if(easter_offset IS NOT NULL, sunday + easter_offset,
              try(make_date(year(sunday), month_no, day_no))) AS day,
           string_agg(DISTINCT holiday_name, '; ' ORDER BY holiday_name) AS names
    FROM (SELECT *, unnest((SELECT list(sunday) FROM easter)) AS sunday FROM holiday_rules)
    GROUP BY ALL
), days AS (
    SELECT series_id, holidays_code,
           unnest(generate_series(history_start, DATE '2027-12-31', INTERVAL 1 DAY))::DATE AS day
    FROM series_config
)
SELECT d.series_id, d.day AS day_local, today.names AS holiday_name,
       today.names IS NOT NULL AS is_holiday,
       today.names IS NULL AND isodow(d.day) <= 5
           AND (yesterday.names IS NOT NULL OR isodow(d.day) = 1)
           AND (tomorrow.names IS NOT NULL OR isodow(d.day) = 5)
           AND coalesce(yesterday.names, tomorrow.names) IS NOT NULL AS is_bridge,
       (SELECT least(count(*), 3) FROM school_holiday_intervals s
        WHERE s.series_id = d.series_id AND s.start_day <= d.day AND d.day < s.end_day
       )::INTEGER AS school_zones_off
FROM days d
LEFT JOIN holidays today ON (today.holidays_code, today.day) = (d.holidays_code, d.day)
LEFT JOIN holidays yesterday
       ON (yesterday.holidays_code, yesterday.day) = (d.holidays_code, d.day - 1)
LEFT JOIN holidays tomorrow ON (tomorrow.holidays_code, tomorrow.day) = (d.holidays_code, d.day + 1)
