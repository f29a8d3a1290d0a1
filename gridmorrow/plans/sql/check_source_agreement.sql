WITH gaps AS (
    SELECT series_id, abs(r.y - c.y) / abs(c.y) AS gap
    FROM ingest_consumption r JOIN ingest_consumption c USING (series_id, ts_utc)
    WHERE r.feed = 'realtime' AND c.feed = 'consolidated' AND c.y <> 0
)
SELECT series_id, count(gap) AS n_pairs, median(gap) AS median_gap,
       (round(median_gap, 9) > 0.02) IS NOT TRUE AS passed
FROM series_config LEFT JOIN gaps USING (series_id)
GROUP BY series_id
