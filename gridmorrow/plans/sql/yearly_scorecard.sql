WITH pooled AS (
    SELECT series_id, ifnull(year(target_day)::VARCHAR, 'all') AS period, count(*) AS half_hours,
           100 * avg(abs(model_cal / nullif(actual, 0) - 1)) AS mape_model,
           100 * avg(abs(bench_cal / nullif(actual, 0) - 1)) AS mape_bench,
           100 * avg(abs(bench / nullif(actual, 0) - 1)) AS mape_bench_raw,
           100 * avg(abs(naive_d7 / nullif(actual, 0) - 1)) AS mape_naive_d7
    FROM scored_backtest
    GROUP BY series_id, ROLLUP (year(target_day))
), duels AS (
    SELECT series_id, ifnull(year(target_day)::VARCHAR, 'all') AS period,
           count(*) AS fought, count(*) FILTER (model_wins) AS won
    FROM daily_errors
    GROUP BY series_id, ROLLUP (year(target_day))
)
SELECT pooled.*, ifnull(fought, 0) AS n_days, ifnull(won, 0) AS days_won, won / fought AS win_rate
FROM pooled LEFT JOIN duels USING (series_id, period)
