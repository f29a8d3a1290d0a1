SELECT j.* REPLACE (
           coalesce(j.bench, s.bench) AS bench,
           coalesce(actual, y) AS actual,
           if(actual IS NULL AND y IS NOT NULL, source, actual_source) AS actual_source
       ),
       j.actual IS NULL AND y IS NOT NULL AS newly_frozen
FROM append_once j LEFT JOIN stage_consumption s USING (series_id, ts_utc)
