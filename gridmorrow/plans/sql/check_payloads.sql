SELECT payload_id, series_id, issued_at, len(points)::INTEGER AS n_points, reason,
       bool_or(reason IS NULL) OVER (PARTITION BY series_id, issued_at, points) AS recovered
FROM payload_verdicts
QUALIFY reason IS NOT NULL
