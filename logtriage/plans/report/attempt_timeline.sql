WITH steps AS (
    SELECT cluster_ts, app_id, attempt, allocated_at AS happened_at, 1 AS kind_no, container_no, 0 AS entry_no,
           host AS detail
    FROM container_spans
    UNION ALL SELECT cluster_ts, app_id, attempt, started_at, 2, NULL, 0, NULL FROM attempt_history
    UNION ALL SELECT cluster_ts, app_id, attempt, logged_at, 3, container_no, entry_no, message
              FROM log_entries WHERE log_level IN ('WARN', 'ERROR', 'FATAL')
    UNION ALL SELECT cluster_ts, app_id, attempt, ended_at, 4, NULL, 0, NULL FROM attempt_history
)
SELECT cluster_ts, app_id, attempt,
       row_number() OVER (PARTITION BY cluster_ts, app_id, attempt
                          ORDER BY happened_at, kind_no, container_no, entry_no)::INT AS step_no,
       happened_at, ['allocated', 'launched', 'logged', 'ended'][kind_no] AS kind, container_no, detail
FROM steps JOIN attempt_history USING (cluster_ts, app_id, attempt)
WHERE status = 'failed' AND happened_at IS NOT NULL
