SELECT * FROM failed_attempts JOIN attempt_diagnoses USING (cluster_ts, app_id, attempt)
