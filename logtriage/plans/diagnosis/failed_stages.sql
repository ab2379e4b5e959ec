SELECT * EXCLUDE (line_no)
FROM stage_failure_lines
QUALIFY row_number() OVER (PARTITION BY cluster_ts, app_id, attempt ORDER BY line_no) = 1
