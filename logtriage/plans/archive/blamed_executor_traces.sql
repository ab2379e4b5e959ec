SELECT cluster_ts, app_id, attempt, executor_no, error_type, code_line
FROM blamed_containers
JOIN unsuccessful_drivers USING (cluster_ts, app_id, attempt)
LEFT JOIN (SELECT *, container_no AS executor_no FROM user_frames WHERE marker = 'executor')
     USING (cluster_ts, app_id, attempt, executor_no)
