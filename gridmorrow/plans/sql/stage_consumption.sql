SELECT series_id, ts_utc, y, bench, bench_d0, feed AS source
FROM ingest_consumption JOIN series_config USING (series_id)
WHERE epoch_us(ts_utc) % 1800000000 = 0 AND timezone('UTC', ts_utc) >= history_start
QUALIFY row_number() OVER (
    PARTITION BY series_id, ts_utc
    ORDER BY y IS NULL, feed, y DESC NULLS LAST, bench DESC NULLS LAST, bench_d0 DESC NULLS LAST
) = 1
