SELECT *, final_state = 'FAILED' OR exit_code <> 0 AS failed
FROM attempt_ends JOIN attempt_exit_codes USING (cluster_ts, app_id, attempt)
