WITH RECURSIVE checks AS (
    SELECT series_id, check_day, check_day - 27 AS current_start,
           (current_start - INTERVAL 1 YEAR)::DATE AS reference_start,
           (check_day - INTERVAL 1 YEAR)::DATE AS reference_end
    FROM (SELECT series_id,
                 unnest(generate_series(history_start, last_full_day, INTERVAL 1 DAY))::DATE AS check_day
          FROM last_full_days JOIN series_config USING (series_id))
), means AS (
    SELECT series_id, day_local, avg(y_ratio) AS y_ratio, avg(temp_daymean) AS temp_daymean,
           avg(lag_d7_r) AS lag_d7_r, avg(morning_trend) AS morning_trend, avg(hdd) AS hdd, avg(cdd) AS cdd
    FROM build_features
    WHERE weather_view = 'observed'
    GROUP BY ALL
), samples AS (
    SELECT series_id, check_day, feature, round(mean, 9) AS mean, day_local >= current_start AS is_current
    FROM (SELECT * FROM means WHERE COLUMNS(*) IS NOT NULL)
         UNPIVOT (mean FOR feature IN (y_ratio, temp_daymean, lag_d7_r, morning_trend, hdd, cdd))
    JOIN checks USING (series_id)
    WHERE day_local BETWEEN current_start AND check_day OR day_local BETWEEN reference_start AND reference_end
), steps AS (
    SELECT series_id, check_day, feature,
           count(*) FILTER (is_current) OVER sample AS n, count(*) FILTER (NOT is_current) OVER sample AS m,
           count(*) FILTER (is_current) OVER (sample ORDER BY mean) AS i,
           count(*) FILTER (NOT is_current) OVER (sample ORDER BY mean) AS j
    FROM samples
    WINDOW sample AS (PARTITION BY series_id, check_day, feature)
), tests AS (
    SELECT series_id, check_day, feature, n, m, max(abs(i * m - j * n)) AS gap
    FROM steps
    WHERE n > 0 AND m > 0
    GROUP BY ALL
), paths AS (
    -- Counts all orderings of the two samples exactly, noting whether each has reached the gap.
    SELECT DISTINCT n, m, gap, 0 AS i, 0 AS j, gap = 0 AS reached, 1::HUGEINT AS ways FROM tests
    UNION ALL
    SELECT n, m, gap, next_i, next_j, reached OR abs(next_i * m - next_j * n) >= gap, sum(ways)
    FROM (SELECT *, unnest([i + 1, i]) AS next_i, unnest([j, j + 1]) AS next_j FROM paths)
    WHERE next_i <= n AND next_j <= m
    GROUP BY ALL
), verdicts AS (
    SELECT n, m, gap, round(sum(if(reached, ways, 0)) / sum(ways), 9) < 0.05 AS drifted
    FROM paths
    WHERE i = n AND j = m
    GROUP BY ALL
), shares AS (
    SELECT series_id, check_day, avg(drifted::INTEGER) AS drift_share,
           coalesce(string_agg(feature, ',' ORDER BY feature) FILTER (drifted), '') AS drifted_features
    FROM tests JOIN verdicts USING (n, m, gap)
    GROUP BY ALL
), signals AS (
    SELECT series_id, check_day, drift_share, drifted_features,
           (SELECT 100 * avg(abs(pred / nullif(actual, 0) - 1)) FROM freeze_actuals j
            WHERE j.series_id = c.series_id AND actual IS NOT NULL
              AND target_day BETWEEN current_start AND c.check_day
            HAVING count(DISTINCT target_day) >= 14) AS mape_live,
           (SELECT 100 * avg(abs(model / nullif(actual, 0) - 1)) FROM calibrated_backtest b
            WHERE b.series_id = c.series_id AND target_day BETWEEN reference_start AND reference_end
            HAVING count(DISTINCT target_day) >= 14) AS mape_backtest
    FROM checks c LEFT JOIN shares USING (series_id, check_day)
), judged AS (
    SELECT *, (mape_live > 1.25 * mape_backtest) IS TRUE AS degraded,
           (degraded OR drift_share >= 0.5) IS TRUE AS retrain
    FROM signals
), stretches AS (
    SELECT *, count(*) FILTER (NOT retrain) OVER (PARTITION BY series_id ORDER BY check_day) AS calm_days
    FROM judged
)
SELECT * EXCLUDE (calm_days),
       count(*) FILTER (retrain) OVER (PARTITION BY series_id, calm_days ORDER BY check_day) AS alarm_days
FROM stretches
