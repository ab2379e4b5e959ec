SELECT cluster_ts, app_id, user_name FROM line_events WHERE kind = 'activation'
