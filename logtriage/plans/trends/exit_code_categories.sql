SELECT exit_code, category, count(DISTINCT (cluster_ts, app_id, attempt)) AS attempts,
       attempts / sum(attempts) OVER (PARTITION BY exit_code) AS code_share
FROM attempt_exit_codes JOIN attempt_diagnoses USING (cluster_ts, app_id, attempt)
GROUP BY exit_code, category
