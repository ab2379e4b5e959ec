-- The attempts that the ResourceManager shows as failed, with their verdict; category 0 stands for none.
SELECT attempt_history.*, coalesce(category, 0) AS category, exception, source_line
FROM attempt_history LEFT JOIN attempt_diagnoses USING (cluster_ts, app_id, attempt)
WHERE status = 'failed'
