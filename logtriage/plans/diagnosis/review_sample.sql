SELECT rule_no,
       row_number() OVER (same_rule ORDER BY md5(concat_ws('_', cluster_ts, app_id, attempt)))::INT AS draw_no,
       cluster_ts, app_id, attempt, category, exception, count(*) OVER same_rule AS candidates
FROM attempt_diagnoses ANTI JOIN attempt_labels USING (cluster_ts, app_id, attempt)
WINDOW same_rule AS (PARTITION BY rule_no)
QUALIFY draw_no <= 10
