WITH biases AS (
    SELECT series_id, seen_on AS target_day, median((model - actual) / abs(nullif(actual, 0))) AS bias
    FROM (SELECT *, target_day + unnest(range(2, 30))::INTEGER AS seen_on FROM backtest_forecasts)
    GROUP BY series_id, seen_on
), published AS (
    SELECT series_id, target_day, actual, ifnull(bias, 0) AS bias,
           model / nullif(1 + ifnull(bias, 0), 0) AS pred
    FROM backtest_forecasts LEFT JOIN biases USING (series_id, target_day)
), widths AS (
    SELECT series_id, seen_on AS target_day,
           quantile_cont(abs(pred - actual) / abs(nullif(actual, 0)), 0.8) AS half_width
    FROM (SELECT *, target_day + unnest(range(2, 58))::INTEGER AS seen_on FROM published)
    GROUP BY series_id, seen_on
)
SELECT series_id, target_day, bias, half_width, 100 * avg(abs(pred / nullif(actual, 0) - 1)) AS mape,
       avg((actual BETWEEN pred * (1 - half_width) AND pred * (1 + half_width))::INTEGER) AS coverage
FROM published LEFT JOIN widths USING (series_id, target_day)
GROUP BY ALL
