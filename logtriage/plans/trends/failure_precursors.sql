WITH RECURSIVE taken AS (
    SELECT row_number() OVER (ORDER BY cluster_ts, app_id, attempt) AS attempt_no, *
    FROM attempt_history
    WHERE status <> 'open' AND ended_at IS NOT NULL
), signs AS (
    SELECT attempt_no, status = 'failed' AS failed, template,
           epoch_ms(any_value(ended_at)) - epoch_ms(min(logged_at)) AS lead_ms
    FROM templated_entries JOIN taken USING (cluster_ts, app_id, attempt)
    WHERE log_level IN ('WARN', 'ERROR', 'FATAL')
    GROUP BY attempt_no, failed, template
    HAVING lead_ms >= 60000
), shown AS (
    SELECT attempt_no, failed, template AS chain, lead_ms FROM signs
    UNION ALL
    SELECT attempt_no, shown.failed, chain || chr(10) || template, signs.lead_ms
    FROM shown JOIN signs USING (attempt_no)
    WHERE signs.lead_ms < shown.lead_ms
)
SELECT chain, count(*) AS attempts, count(*) FILTER (failed) AS failures, failures / attempts AS failure_rate,
       avg(lead_ms) FILTER (failed) AS mean_lead_ms
FROM shown
GROUP BY chain
HAVING failures >= 3 AND 100 * failures >= (SELECT count(*) FROM taken WHERE status = 'failed')
