SELECT cluster_ts, app_id, attempt, am_exception FROM driver_signals
