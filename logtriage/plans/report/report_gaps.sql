WITH suspects AS (
    SELECT cluster_ts, app_id, attempt FROM line_events WHERE final_state = 'FAILED' OR exit_code <> 0
    UNION SELECT cluster_ts, app_id, attempt FROM attempt_diagnoses
    EXCEPT SELECT cluster_ts, app_id, attempt FROM failure_report
), logged AS (
    SELECT cluster_ts, app_id, attempt, list(kind) AS kinds
    FROM suspects LEFT JOIN line_events USING (cluster_ts, app_id, attempt)
    GROUP BY ALL
)
SELECT cluster_ts, app_id, attempt,
       concat_ws(',', if(list_contains(kinds, 'start'), NULL, 'no_start'),
                 if(list_contains(kinds, 'allocation'), NULL, 'no_allocation'),
                 if(list_contains(kinds, 'end'), NULL, 'no_end'),
                 if(list_contains(kinds, 'exit'), NULL, 'no_exit'),
                 if(has_user, NULL, 'no_user'),
                 if(driver_no IS NULL, 'no_logs', NULL),
                 if(succeeded, 'driver_succeeded', NULL),
                 if(status = 'succeeded', 'rm_succeeded', NULL)) AS reasons
FROM logged
LEFT JOIN (SELECT DISTINCT cluster_ts, app_id, true AS has_user FROM application_users) USING (cluster_ts, app_id)
LEFT JOIN driver_signals USING (cluster_ts, app_id, attempt)
LEFT JOIN attempt_history USING (cluster_ts, app_id, attempt)
