SELECT cluster_ts, app_id, attempt, container_no AS driver_no, log_text FROM container_logs WHERE is_driver
