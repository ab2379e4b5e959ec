-- The templates of each attempt's warnings and errors.
SELECT cluster_ts, app_id, attempt, template, count(*) AS entries
FROM templated_entries
WHERE log_level IN ('WARN', 'ERROR', 'FATAL')
GROUP BY ALL
