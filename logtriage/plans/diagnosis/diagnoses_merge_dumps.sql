WITH all_pieces AS (
    SELECT record_id, value FROM container_records UNION ALL SELECT * FROM dump_pieces
), merged AS (
    WITH container_records AS (SELECT * FROM all_pieces) SELECT * FROM ({{attempt_diagnoses}})
)
SELECT cluster_ts, app_id, attempt,
       CASE WHEN earlier.rule_no IS NULL THEN 'inserted' WHEN merged.rule_no IS NULL THEN 'deleted'
            WHEN earlier = merged THEN 'unchanged' ELSE 'updated' END AS merge_action,
       coalesce(merged.category, earlier.category) AS category,
       coalesce(merged.exception, earlier.exception) AS exception,
       coalesce(merged.stage, earlier.stage) AS stage, coalesce(merged.source_line, earlier.source_line) AS source_line,
       coalesce(merged.rule_no, earlier.rule_no) AS rule_no
FROM attempt_diagnoses AS earlier FULL JOIN merged USING (cluster_ts, app_id, attempt)
