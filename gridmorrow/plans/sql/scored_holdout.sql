-- The holdout of every series that has rows to train on, with all that stands beside a model's forecast.
SELECT series_id, ts_utc, day_local, n_train, y AS actual, level, lag_d7_r * level AS naive_d7
FROM holdout_split
JOIN load_features USING (series_id, ts_utc, day_local, y)
JOIN (SELECT series_id, count(*) AS n_train FROM holdout_split WHERE role = 'train' GROUP BY ALL)
USING (series_id)
WHERE role = 'holdout'
