-- Every distinct payload, with the reason for its rejection if there is one.
WITH faults AS (
    SELECT payload_id, count(*) AS n_items,
           bool_or(json_type(item) IS DISTINCT FROM 'OBJECT'
               OR json_type(item, '$.hourly') NOT IN ('OBJECT', 'NULL')
               OR json_type(item, '$.hourly.time') NOT IN ('ARRAY', 'NULL')
               OR list_bool_or([
                   json_type(a) NOT IN ('ARRAY', 'NULL')
                   OR list_has_any(json_type(a, '$[*]'), ['VARCHAR', 'BOOLEAN', 'ARRAY', 'OBJECT'])
                   FOR a IN arrays
               ])) AS mistyped,
           bool_or(json_type(item, '$.hourly.time') IS DISTINCT FROM 'ARRAY' OR list_bool_or([
               try_strptime(t, '%Y-%m-%dT%H:00') IS NULL FOR t IN times
           ])) AS bad_time,
           bool_or(list_bool_or([
               json_type(a) = 'ARRAY' AND json_array_length(a) <> len(times) FOR a IN arrays
           ])) AS ragged
    FROM payload_items
    GROUP BY ALL
)
SELECT DISTINCT payload_id, series_id, issued_at, points, CASE
    WHEN body IS NULL THEN 'no_body'
    WHEN coalesce(try(json_type(body)), '') NOT IN ('OBJECT', 'ARRAY') OR mistyped THEN 'unreadable'
    WHEN coalesce(n_items, 0) <> len(points) THEN 'count_mismatch'
    WHEN bad_time THEN 'bad_time'
    WHEN ragged THEN 'ragged' END AS reason
FROM weather_payloads LEFT JOIN faults USING (payload_id)
