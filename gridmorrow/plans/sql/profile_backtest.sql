WITH profiles AS (
    SELECT series_id, fold, isodow(day_local) AS weekday, slot,
           count(*) AS n_train, avg(y_ratio) AS profile
    FROM walk_forward_folds JOIN training_rows USING (series_id)
    WHERE day_local <= train_end
    GROUP BY ALL
), tests AS (
    SELECT *, isodow(day_local) AS weekday
    FROM walk_forward_folds JOIN load_features USING (series_id)
    WHERE train_rows > 0 AND day_local BETWEEN test_start AND test_end
)
SELECT series_id, ts_utc, day_local, slot, fold, y AS actual, ifnull(n_train, 0) AS n_train,
       profile * level AS pred
FROM tests LEFT JOIN profiles USING (series_id, fold, weekday, slot)
