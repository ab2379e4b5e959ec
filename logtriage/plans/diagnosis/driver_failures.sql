WITH ruled AS (
    SELECT *, CASE WHEN marker IS NULL THEN 5
                   WHEN error_type = 'org.apache.hadoop.mapred.InvalidInputException' THEN 6
                   WHEN origin = 'spark' THEN 7 WHEN origin = 'scala' THEN 8 ELSE 9 END AS rule_no
    FROM launched_failures
    LEFT JOIN (SELECT *, container_no AS driver_no FROM user_frames WHERE marker = 'master')
         USING (cluster_ts, app_id, attempt, driver_no)
    WHERE stage IS NULL
)
SELECT cluster_ts, app_id, attempt, [9, 2, 7, 3, 9][rule_no - 4] AS category,
       coalesce(error_type, 'ErrorDriver') AS exception,
       -1 AS stage, coalesce(code_line, -1) AS source_line, rule_no
FROM ruled
