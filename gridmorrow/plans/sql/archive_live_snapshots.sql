WITH hours AS (
    SELECT series_id, issued_at, points[item_no] AS point,
           timezone('UTC', try_strptime(unnest(times), '%Y-%m-%dT%H:%M')) AS ts_utc,
           unnest(try_cast(arrays[1] AS DOUBLE[])) AS temperature_2m,
           unnest(try_cast(arrays[2] AS DOUBLE[])) AS cloud_cover,
           unnest(try_cast(arrays[3] AS DOUBLE[])) AS shortwave_radiation,
           unnest(try_cast(arrays[4] AS DOUBLE[])) AS wind_speed_10m,
           payload_id, item_no, generate_subscripts(times, 1) AS hour_no
    FROM payload_items
    WHERE payload_id IN (SELECT payload_id FROM payload_verdicts WHERE reason IS NULL)
)
SELECT * EXCLUDE (item_no, hour_no)
FROM hours
QUALIFY row_number() OVER (
    PARTITION BY series_id, issued_at, point, ts_utc
    ORDER BY payload_id DESC, item_no DESC, hour_no DESC
) = 1
