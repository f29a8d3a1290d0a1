WITH windows AS (
    SELECT series_id, target_day AS scored_day, 100 * abs(pred / nullif(actual, 0) - 1) AS error,
           target_day + unnest(range(56))::INTEGER AS target_day
    FROM freeze_actuals
    WHERE actual IS NOT NULL
)
SELECT series_id, target_day,
       count(DISTINCT scored_day) FILTER (target_day - scored_day < 28) AS days_28,
       if(days_28 >= 14, avg(error) FILTER (target_day - scored_day < 28), NULL) AS mape_28,
       count(DISTINCT scored_day) AS days_56, if(days_56 >= 28, avg(error), NULL) AS mape_56
FROM (SELECT DISTINCT series_id, target_day FROM freeze_actuals)
LEFT JOIN windows USING (series_id, target_day)
GROUP BY series_id, target_day
