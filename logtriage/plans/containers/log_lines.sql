-- Every line of every container's log, counted from 1.
SELECT cluster_ts, app_id, attempt, container_no, is_driver, generate_subscripts(lines, 1) AS line_no,
       unnest(lines) AS line
FROM (SELECT *, string_split(log_text, chr(10)) AS lines FROM container_logs)
