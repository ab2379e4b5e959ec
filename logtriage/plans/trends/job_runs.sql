SELECT attempt_history.*, app_name
FROM attempt_history JOIN driver_signals USING (cluster_ts, app_id, attempt)
WHERE status <> 'open' AND user_name IS NOT NULL AND app_name IS NOT NULL
