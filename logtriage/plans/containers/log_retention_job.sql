WITH evidence AS (
    SELECT min(record_id) AS record_id
    FROM container_log_ingest
    JOIN container_logs USING (cluster_ts, app_id, attempt, container_no, log_text)
    JOIN attempt_diagnoses USING (cluster_ts, app_id, attempt)
    LEFT JOIN executor_failures USING (cluster_ts, app_id, attempt)
    WHERE is_driver OR container_no = executor_no
    GROUP BY cluster_ts, app_id, attempt, container_no)
SELECT DISTINCT record_id, cluster_ts, app_id, attempt, container_no,
       CASE WHEN max(arrived_at) OVER (PARTITION BY cluster_ts, app_id, attempt) >= TIMESTAMP '2025-03-24' THEN 'recent'
            WHEN record_id IN (SELECT record_id FROM evidence) THEN 'evidence' ELSE 'deleted' END AS fate,
       strlen(log_text) AS log_bytes
FROM container_log_ingest JOIN (SELECT DISTINCT record_id, arrived_at FROM container_records) USING (record_id)
