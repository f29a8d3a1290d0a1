-- One row per item of each payload whose body is a JSON object or array.
WITH bodies AS (
    SELECT DISTINCT payload_id, series_id, issued_at, points,
           CASE try(json_type(body)) WHEN 'OBJECT' THEN '[' || body || ']'
                                     WHEN 'ARRAY' THEN body END AS listed
    FROM weather_payloads
), items AS (
    SELECT * EXCLUDE (listed), unnest(json_extract(listed, '$[*]')) AS item,
           unnest(range(1, json_array_length(listed)::BIGINT + 1)) AS item_no
    FROM bodies
)
SELECT *, json_extract_string(item, '$.hourly.time[*]') AS times, [
    json_extract(item, '$.hourly.' || name)
    FOR name IN ['temperature_2m', 'cloud_cover', 'shortwave_radiation', 'wind_speed_10m']
] AS arrays
FROM items
