SELECT cluster_ts, app_id, attempt, event_time AS end_time, final_state FROM line_events WHERE kind = 'end'
