SELECT cluster_ts, app_id, attempt, if(result_too_large, 4, 8) AS category, am_exception AS exception, stage,
       stage_line AS source_line, if(result_too_large, 10, 11) AS rule_no
FROM launched_failures
WHERE stage IS NOT NULL AND executor_no IS NULL
