WITH located AS (
    SELECT *, count(*) OVER (PARTITION BY app_name, source_line, exception) AS alike
    FROM attempt_diagnoses JOIN driver_signals USING (cluster_ts, app_id, attempt)
    WHERE source_line <> -1 AND app_name IS NOT NULL
)
SELECT app_name, source_line, count(*) AS attempts, count(DISTINCT (cluster_ts, app_id)) AS applications,
       first(exception ORDER BY alike DESC, exception) AS top_exception,
       count(*) / sum(count(*)) OVER (PARTITION BY app_name) AS program_share
FROM located
GROUP BY app_name, source_line
