WITH errors AS (
    SELECT series_id, DATE '2026-01-21' - target_day AS age,
           if(age <= 29, (pred_raw - actual) / abs(actual), NULL) AS raw,
           abs(pred - actual) / abs(actual) AS published
    FROM error_history
    WHERE actual <> 0 AND age BETWEEN 2 AND 57
)
SELECT series_id, DATE '2026-01-21' AS target_day, ifnull(median(raw), 0) AS bias,
       count(raw) AS n_bias, quantile_cont(published, 0.8) AS half_width, count(published) AS n_width
FROM series_config LEFT JOIN errors USING (series_id)
GROUP BY series_id
