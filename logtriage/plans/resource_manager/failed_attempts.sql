SELECT cluster_ts, app_id, attempt, user_name, start_time, end_time, containers
FROM spans_with_containers JOIN application_users USING (cluster_ts, app_id)
