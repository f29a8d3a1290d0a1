SELECT series_id, r.model_version, count(DISTINCT target_day) AS days_issued,
       min(target_day) AS first_day, max(target_day) AS last_day, max(issued_at) AS last_issued_at,
       if(bool_and(r.model_version IS NOT NULL) OVER (), 'ok', 'degraded') AS service_status
FROM series_config
LEFT JOIN champion_registry r USING (series_id)
LEFT JOIN append_once USING (series_id)
GROUP BY series_id, r.model_version
