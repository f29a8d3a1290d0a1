SELECT series_id, b.mape_model_cal AS backtest_mape_model, b.mape_bench_cal AS backtest_mape_bench,
       b.win_rate AS backtest_win_rate, b.coverage AS backtest_coverage,
       l.n_days AS live_days, l.mape_model AS live_mape_model, l.mape_bench AS live_mape_bench,
       l.win_rate AS live_win_rate, drift_share, retrain
FROM series_config
LEFT JOIN publish_scores b USING (series_id)
LEFT JOIN live_summary l USING (series_id)
LEFT JOIN drift_report USING (series_id)
