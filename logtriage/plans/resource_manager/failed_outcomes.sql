SELECT cluster_ts, app_id, attempt, end_time FROM attempt_outcomes WHERE failed
