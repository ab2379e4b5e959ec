WITH ruled AS (
    SELECT *, CASE WHEN marker IS NULL THEN 12 WHEN code_line IS NULL THEN 13
                   WHEN origin = 'spark' THEN 14 WHEN origin = 'scala' THEN 15 ELSE 16 END AS rule_no
    FROM launched_failures
    LEFT JOIN (SELECT *, container_no AS executor_no FROM user_frames WHERE marker = 'executor')
         USING (cluster_ts, app_id, attempt, executor_no)
    WHERE executor_no IS NOT NULL
)
SELECT cluster_ts, app_id, attempt, executor_no, [8, 6, 6, 5, 9][rule_no - 11] AS category,
       if(rule_no = 12, am_exception, error_type) AS exception, stage,
       if(rule_no <= 13, stage_line, code_line) AS source_line, rule_no
FROM ruled
