SELECT * FROM attempt_starts JOIN failed_outcomes USING (cluster_ts, app_id, attempt)
