SELECT * FROM failure_report ORDER BY cluster_ts, app_id, attempt
