WITH live AS (
    SELECT run_id, count(DISTINCT target_day) AS live_days,
           100 * avg(abs(pred / nullif(actual, 0) - 1)) AS live_mape
    FROM training_runs r
    LEFT JOIN append_once j ON j.series_id = r.series_id AND actual IS NOT NULL
                           AND holdout_end - target_day BETWEEN 0 AND 55
    GROUP BY ALL
), judged AS (
    SELECT *, CASE WHEN row_number() OVER (PARTITION BY series_id ORDER BY decided_at, run_id) > 1
                   THEN if(live_days >= 28, 'live', 'replica') END AS basis
    FROM training_runs JOIN live USING (run_id)
)
SELECT run_id, series_id, decided_at, live_days, basis, challenger_mape,
       CASE basis WHEN 'live' THEN live_mape WHEN 'replica' THEN replica_mape END AS champion_mape,
       basis IS NULL OR forced
           OR (round(challenger_mape, 9) < round(champion_mape, 9)) IS TRUE AS promoted
FROM judged
