SELECT * FROM attempt_spans JOIN application_users USING (cluster_ts, app_id)
