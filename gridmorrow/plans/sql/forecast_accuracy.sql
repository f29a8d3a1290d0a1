WITH scores AS (
    SELECT series_id, forecast, count(predicted) AS n_rows,
           100 * avg(abs(predicted / nullif(actual, 0) - 1)) AS mape,
           sqrt(avg((predicted - actual) ** 2)) AS rmse,
           100 * avg((predicted - actual) / abs(nullif(actual, 0))) AS bias
    FROM scored_backtest
    UNPIVOT INCLUDE NULLS (predicted FOR forecast IN (
        model_cal, bench_cal, model, bench, naive_d7, seasonal_d7_d14, model_perfect_weather
    ))
    GROUP BY ALL
)
SELECT *, if(mape IS NULL, NULL,
             rank() OVER (PARTITION BY series_id ORDER BY round(mape, 9) NULLS LAST)
          )::INTEGER AS mape_rank
FROM scores
