SELECT attempt_diagnoses.*, am_exception, app_name, getter_error, result_too_large, executor_no
FROM attempt_diagnoses
JOIN driver_signals USING (cluster_ts, app_id, attempt)
LEFT JOIN blamed_containers USING (cluster_ts, app_id, attempt)
