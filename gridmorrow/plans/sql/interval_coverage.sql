WITH judged AS (
    SELECT series_id, 'backtest' AS origin, target_day, actual, lo, hi
    FROM scored_backtest WHERE lo IS NOT NULL
    UNION ALL
    SELECT series_id, 'live', target_day, actual, lo, hi FROM freeze_actuals WHERE actual IS NOT NULL
)
SELECT series_id, origin, date_trunc('month', target_day)::DATE AS month_start, count(*) AS n_rows,
       count(*) FILTER (actual BETWEEN lo AND hi) AS n_inside,
       count(*) FILTER (actual < lo) AS n_below, count(*) FILTER (actual > hi) AS n_above,
       n_inside / n_rows AS coverage, avg(hi - lo) AS mean_width
FROM judged
GROUP BY series_id, origin, month_start
