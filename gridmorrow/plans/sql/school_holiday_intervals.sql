WITH parsed AS (
    SELECT *, [
        try_cast(if(regexp_matches(text, 'T.*[Z+-]'), text, text || '+00') AS TIMESTAMPTZ)
        FOR text IN [start_date, end_date]
    ] AS instants
    FROM school_holidays
    WHERE zones IN ('Zone A', 'Zone B', 'Zone C') AND population IN ('-', 'Élèves')
)
SELECT series_id, zones AS school_zone, timezone(timezone, instants[1])::DATE AS start_day,
       timezone(timezone, instants[2])::DATE AS end_day, min(description) AS description
FROM parsed JOIN series_config USING (holidays_code)
WHERE instants[1] IS NOT NULL AND instants[2] IS NOT NULL
GROUP BY ALL
