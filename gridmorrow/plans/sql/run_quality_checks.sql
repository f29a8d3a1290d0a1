WITH offences(series_id, check_name) AS (
    SELECT series_id, 'consumption.ts_utc.unique' FROM stage_consumption
    GROUP BY series_id, ts_utc HAVING count(*) > 1
    UNION ALL SELECT series_id, 'calendar.day_local.unique' FROM build_calendar
    GROUP BY series_id, day_local HAVING count(*) > 1
    UNION ALL SELECT series_id, 'weather.ts_utc.unique' FROM national_weather
    GROUP BY series_id, weather_view, ts_utc HAVING count(*) > 1
    UNION ALL SELECT series_id, 'mart.ts_utc.unique' FROM build_mart
    GROUP BY series_id, ts_utc HAVING count(*) > 1
    UNION ALL SELECT series_id, 'consumption.ts_utc.not_null' FROM stage_consumption
    WHERE ts_utc IS NULL
    UNION ALL SELECT series_id, 'calendar.day_local.not_null' FROM build_calendar
    WHERE day_local IS NULL
    UNION ALL SELECT series_id, 'mart.ts_utc.not_null' FROM build_mart WHERE ts_utc IS NULL
    UNION ALL SELECT series_id, 'mart.day_local.not_null' FROM build_mart WHERE day_local IS NULL
    UNION ALL SELECT series_id,
        if(measure IN ('y', 'bench'), 'consumption.' || measure, 'weather.temp') || '.range'
    FROM check_ranges
    UNION ALL SELECT series_id, 'consumption.source.accepted' FROM stage_consumption
    WHERE source NOT IN ('consolidated', 'realtime') GROUP BY series_id, source
    UNION ALL SELECT series_id, 'calendar.school_zones_off.accepted' FROM build_calendar
    WHERE school_zones_off NOT BETWEEN 0 AND 3 GROUP BY series_id, school_zones_off
    UNION ALL SELECT series_id, 'weather.weather_view.accepted' FROM national_weather
    WHERE weather_view NOT IN ('observed', 'forecast_d1') GROUP BY series_id, weather_view
    UNION ALL SELECT series_id, 'mart.y.gaps' FROM check_gap_ratio WHERE NOT passed
    UNION ALL SELECT series_id, 'consumption.y.agreement' FROM check_source_agreement WHERE NOT passed
), suite AS (
    SELECT series_id, unnest([
        'consumption.ts_utc.unique', 'consumption.ts_utc.not_null', 'consumption.y.range',
        'consumption.bench.range', 'consumption.source.accepted', 'consumption.y.agreement',
        'calendar.day_local.unique', 'calendar.day_local.not_null',
        'calendar.school_zones_off.accepted',
        'weather.ts_utc.unique', 'weather.temp.range', 'weather.weather_view.accepted',
        'mart.ts_utc.unique', 'mart.ts_utc.not_null', 'mart.day_local.not_null', 'mart.y.gaps'
    ]) AS check_name
    FROM series_config
)
SELECT series_id, check_name, count(o.series_id) AS failures, failures = 0 AS passed
FROM suite LEFT JOIN offences o USING (series_id, check_name)
GROUP BY series_id, check_name
