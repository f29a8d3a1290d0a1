SELECT series_id, date_trunc('quarter', timezone(timezone, ts_utc))::DATE AS quarter_start, source,
       count(*) AS n_rows, 100 * avg((bench - y) / abs(y)) AS bias,
       100 * avg(abs(bench / y - 1)) AS mape
FROM stage_consumption JOIN series_config USING (series_id)
WHERE bench IS NOT NULL AND y <> 0
GROUP BY ALL
