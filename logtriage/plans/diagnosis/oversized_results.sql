SELECT cluster_ts, app_id, attempt, result_too_large FROM driver_signals
