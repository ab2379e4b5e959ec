SELECT cluster_ts, app_id, attempt, container_no, host, epoch FROM line_events WHERE kind = 'allocation'
