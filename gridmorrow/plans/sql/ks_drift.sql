WITH RECURSIVE steps AS (
    SELECT series_id, feature,
           count(*) FILTER (period = 'current') OVER sample AS n,
           count(*) FILTER (period = 'reference') OVER sample AS m,
           count(*) FILTER (period = 'current') OVER (sample ORDER BY round(mean, 9)) AS i,
           count(*) FILTER (period = 'reference') OVER (sample ORDER BY round(mean, 9)) AS j
    FROM seasonal_windows
    UNPIVOT (mean FOR feature IN (y_ratio, temp_daymean, lag_d7_r, morning_trend, hdd, cdd))
    WINDOW sample AS (PARTITION BY series_id, feature)
), tests AS (
    SELECT series_id, feature, n, m, max(abs(i * m - j * n)) AS gap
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
), p_values AS (
    SELECT n, m, gap, sum(if(reached, ways, 0)) / sum(ways) AS p_value
    FROM paths
    WHERE i = n AND j = m
    GROUP BY ALL
)
SELECT series_id, feature, n AS n_current, m AS n_reference, gap / (n * m) AS statistic, p_value,
       round(p_value, 9) < 0.05 AS drifted
FROM tests JOIN p_values USING (n, m, gap)
