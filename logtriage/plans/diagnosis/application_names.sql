SELECT cluster_ts, app_id, attempt, app_name FROM driver_signals
