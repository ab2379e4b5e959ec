WITH retries AS (
    SELECT cluster_ts, app_id, attempt - 1 AS attempt, status AS retry_status,
           if(rule_no IS NULL, NULL, (category, exception, source_line)) AS retry_fault
    FROM attempt_history LEFT JOIN attempt_diagnoses USING (cluster_ts, app_id, attempt)
    WHERE status <> 'open'
)
SELECT category, count(*) AS failures, count(retry_status) AS retried,
       count(*) FILTER (retry_status = 'succeeded') AS recovered,
       count(*) FILTER (retry_status = 'failed' AND retry_fault = (category, exception, source_line)) AS failed_alike,
       recovered / nullif(retried, 0) AS recovery_rate
FROM categorized_failures LEFT JOIN retries USING (cluster_ts, app_id, attempt)
GROUP BY category
