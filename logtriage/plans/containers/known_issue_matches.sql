WITH hits AS (
    SELECT issue_id, cluster_ts, app_id, attempt, count(*) AS logs
    FROM known_issues JOIN container_logs ON phrase <> '' AND contains(log_text, phrase)
    GROUP BY ALL
)
SELECT issue_id, coalesce(sum(logs), 0)::BIGINT AS containers, count(logs) AS attempts,
       count(rule_no) AS diagnosed_attempts
FROM known_issues LEFT JOIN hits USING (issue_id) LEFT JOIN attempt_diagnoses USING (cluster_ts, app_id, attempt)
GROUP BY ALL
