SELECT cluster_ts, app_id, attempt, event_time AS start_time FROM line_events WHERE kind = 'start'
