WITH months AS (
    SELECT *, unnest(generate_series(date_trunc('month', backtest_start) - INTERVAL 6 MONTH,
                                     last_full_day, INTERVAL 1 MONTH))::DATE AS test_start
    FROM series_config JOIN last_full_days USING (series_id)
), folds AS (
    SELECT *, least(last_day(test_start), last_full_day) AS test_end
    FROM months
    WHERE test_start >= backtest_start - INTERVAL 6 MONTH
)
SELECT series_id, strftime(test_start, '%Y-%m') AS fold, test_start - 2 AS train_end,
       test_start, test_end,
       (SELECT count(*) FROM training_rows t
        WHERE t.series_id = f.series_id AND day_local <= test_start - 2) AS train_rows,
       (SELECT count(*) FROM load_grid g
        WHERE g.series_id = f.series_id AND day_local BETWEEN test_start AND test_end) AS test_rows,
       test_end < backtest_start AS warm_up
FROM folds f
