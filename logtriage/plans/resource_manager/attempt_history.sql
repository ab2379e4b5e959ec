WITH times AS (
    SELECT cluster_ts, app_id, attempt,
           min(logged_at) FILTER (kind = 'start') AS started_at, min(logged_at) FILTER (kind = 'end') AS ended_at
    FROM line_events
    WHERE kind <> 'activation'
    GROUP BY ALL
), verdicts AS (
    SELECT cluster_ts, app_id, attempt, bool_or(failed) AS failed FROM attempt_outcomes GROUP BY ALL
), owners AS (
    SELECT cluster_ts, app_id, min(user_name) AS user_name, min(queue) AS queue FROM line_events GROUP BY ALL
)
SELECT cluster_ts, app_id, attempt, user_name, queue,
       CASE failed WHEN true THEN 'failed' WHEN false THEN 'succeeded' ELSE 'open' END AS status,
       started_at, ended_at,
       CASE WHEN ended_at >= started_at THEN date_diff('millisecond', started_at, ended_at) END AS duration_ms
FROM times LEFT JOIN verdicts USING (cluster_ts, app_id, attempt) LEFT JOIN owners USING (cluster_ts, app_id)
