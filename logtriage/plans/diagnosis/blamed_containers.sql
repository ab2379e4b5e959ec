SELECT cluster_ts, app_id, attempt, executor_no FROM failed_stages WHERE executor_no IS NOT NULL
