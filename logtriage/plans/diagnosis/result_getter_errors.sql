SELECT cluster_ts, app_id, attempt, getter_error FROM driver_signals
