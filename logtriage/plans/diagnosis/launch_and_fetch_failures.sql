WITH types AS (
    SELECT cluster_ts, app_id, attempt, container_no AS driver_no,
           max(error_type) FILTER (marker = 'getter') AS getter_type,
           max(error_type) FILTER (marker = 'context') AS context_type
    FROM error_blocks
    GROUP BY ALL
), ruled AS (
    SELECT *, CASE WHEN am_exception = 'java.lang.ClassNotFoundException' THEN 1
                   WHEN getter_error AND getter_type IS NULL THEN 2
                   WHEN getter_error THEN 3
                   WHEN am_exception = 'java.lang.IllegalArgumentException' AND app_name IS NULL THEN 4 END AS rule_no
    FROM driver_signals
    LEFT JOIN types USING (cluster_ts, app_id, attempt, driver_no)
    LEFT JOIN failed_stages USING (cluster_ts, app_id, attempt)
    WHERE NOT succeeded
)
SELECT cluster_ts, app_id, attempt, [1, 9, 4, 1][rule_no] AS category,
       [am_exception, 'ErrorDriver', getter_type, coalesce(context_type, 'Log incomplete')][rule_no] AS exception,
       coalesce(if(rule_no IN (2, 3), stage, NULL), -1) AS stage,
       coalesce(if(rule_no IN (2, 3), stage_line, NULL), -1) AS source_line, rule_no
FROM ruled
WHERE rule_no IS NOT NULL
