SELECT * FROM attempt_spans JOIN containers_per_attempt USING (cluster_ts, app_id, attempt)
