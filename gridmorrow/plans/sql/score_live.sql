WITH windows AS (
    SELECT *, target_day + unnest(range(2, 30))::INTEGER AS seen_on FROM freeze_actuals
), biases AS (
    SELECT series_id, seen_on AS target_day, median((bench - actual) / abs(nullif(actual, 0))) AS bias
    FROM windows
    GROUP BY series_id, seen_on
    HAVING count(DISTINCT windows.target_day) >= 14
), corrected AS (
    SELECT *, bench / nullif(1 + ifnull(bias, 0), 0) AS bench_cal,
           pred + bench_cal IS NOT NULL AND actual <> 0 AS scorable
    FROM freeze_actuals LEFT JOIN biases USING (series_id, target_day)
)
SELECT series_id, target_day,
       100 * avg(abs(pred / nullif(actual, 0) - 1)) FILTER (scorable) AS mape_model,
       100 * avg(abs(bench_cal / nullif(actual, 0) - 1)) FILTER (scorable) AS mape_bench,
       100 * avg(abs(bench / nullif(actual, 0) - 1)) FILTER (scorable) AS mape_bench_raw,
       count(*) FILTER (actual BETWEEN lo AND hi) / count(actual) AS coverage,
       round(mape_model, 9) < round(mape_bench, 9) AS model_wins
FROM corrected
GROUP BY series_id, target_day
HAVING count(*) FILTER (scorable) >= 46
