SELECT kind, cluster_ts, app_id, attempt, event_time, user_name, container_no, host, epoch, final_state, exit_code
FROM line_events
WHERE app_id BETWEEN 0 AND 2147483647
