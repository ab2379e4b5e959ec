-- Each attempt is reported anew at every moment at which one of its rows arrives. To run the report on all those states
-- at once, each state poses as a cluster of its own.
WITH all_events AS (
    SELECT * FROM line_events
), all_sections AS (
    SELECT *
    FROM container_log_ingest JOIN (SELECT DISTINCT record_id, arrived_at FROM container_records) USING (record_id)
), finals AS (
    SELECT DISTINCT cluster_ts, app_id, attempt, (category, exception, stage, source_line) AS final FROM failure_report
), states AS (
    SELECT row_number() OVER (ORDER BY cluster_ts, app_id, attempt, moment) AS state_no, *
    FROM (SELECT DISTINCT finals.*, arrived_at AS moment
          FROM finals
          JOIN (SELECT cluster_ts, app_id, attempt AS of_attempt, arrived_at FROM all_events
                UNION SELECT cluster_ts, app_id, attempt, arrived_at FROM all_sections) USING (cluster_ts, app_id)
          WHERE of_attempt IS NULL OR of_attempt = attempt)
), failed_states AS (
    WITH line_events AS (
        SELECT e.* REPLACE (state_no AS cluster_ts)
        FROM all_events e JOIN states s ON e.cluster_ts = s.cluster_ts AND e.app_id = s.app_id
        WHERE arrived_at <= moment AND (e.attempt IS NULL OR e.attempt = s.attempt))
    SELECT DISTINCT cluster_ts AS state_no FROM ({{failed_attempts}})
), judged_states AS (
    WITH container_log_ingest AS (
        SELECT c.* REPLACE (state_no AS cluster_ts)
        FROM all_sections c
        JOIN states s ON c.cluster_ts = s.cluster_ts AND c.app_id = s.app_id AND c.attempt = s.attempt
        WHERE arrived_at <= moment)
    SELECT cluster_ts AS state_no, (category, exception, stage, source_line) AS verdict FROM ({{attempt_diagnoses}})
), summary AS (
    SELECT cluster_ts, app_id, attempt, min(moment) AS rm_ready_at,
           min(moment) FILTER (verdict IS NOT NULL) AS first_reported_at,
           min(moment) FILTER (stays) AS settled_at, count(DISTINCT verdict) AS verdicts
    FROM (SELECT *, bool_and(verdict IS NOT DISTINCT FROM final)
                    OVER (PARTITION BY cluster_ts, app_id, attempt ORDER BY moment DESC) AS stays
          FROM states JOIN failed_states USING (state_no) LEFT JOIN judged_states USING (state_no))
    GROUP BY ALL
)
SELECT summary.*, CAST(floor((epoch_us(settled_at) - epoch_us(ended_at)) / 1000) AS BIGINT) AS wait_ms
FROM summary JOIN attempt_history USING (cluster_ts, app_id, attempt)
