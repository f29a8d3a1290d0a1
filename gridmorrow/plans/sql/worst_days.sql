SELECT e.series_id,
       row_number() OVER (
           PARTITION BY e.series_id ORDER BY round(mape_model_cal, 9) DESC, target_day
       )::INTEGER AS day_rank,
       target_day, mape_model_cal AS mape_model, mape_bench_cal AS mape_bench,
       holiday_name, is_bridge IS TRUE AS is_bridge, temp_daymean, temp_minus_level
FROM daily_errors e
LEFT JOIN daily_temperatures USING (series_id, target_day)
LEFT JOIN build_calendar c ON c.series_id = e.series_id AND day_local = target_day
QUALIFY day_rank <= 10
