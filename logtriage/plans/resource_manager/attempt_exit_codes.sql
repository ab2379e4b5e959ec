SELECT cluster_ts, app_id, attempt, exit_code FROM line_events WHERE kind = 'exit'
