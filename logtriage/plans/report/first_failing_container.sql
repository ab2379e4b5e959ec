SELECT cluster_ts, app_id, attempt, container_no, logged_at, message,
       count(DISTINCT container_no) OVER same_attempt AS containers_with_errors, container_no = executor_no AS is_blamed
FROM log_entries
SEMI JOIN attempt_diagnoses USING (cluster_ts, app_id, attempt)
LEFT JOIN failed_stages USING (cluster_ts, app_id, attempt)
WHERE log_level IN ('ERROR', 'FATAL') AND logged_at IS NOT NULL
WINDOW same_attempt AS (PARTITION BY cluster_ts, app_id, attempt)
QUALIFY row_number() OVER (same_attempt ORDER BY logged_at, container_no, entry_no) = 1
