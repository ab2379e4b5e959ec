SELECT cluster_ts, app_id, attempt, count(*)::INT AS failures,
       first(stage ORDER BY line_no) AS first_stage, first(stage_line ORDER BY line_no) AS first_stage_line,
       last(stage ORDER BY line_no) AS last_stage, last(stage_line ORDER BY line_no) AS last_stage_line,
       last(executor_no ORDER BY line_no) AS last_executor_no
FROM stage_failure_lines SEMI JOIN unsuccessful_drivers USING (cluster_ts, app_id, attempt)
GROUP BY cluster_ts, app_id, attempt
HAVING first_stage <> last_stage OR first_stage_line <> last_stage_line
