WITH RECURSIVE failures AS (
    SELECT cluster_ts, app_id, attempt, ended_at, [cluster_ts, app_id, attempt] AS id
    FROM attempt_history
    WHERE status = 'failed' AND ended_at IS NOT NULL
), hosted AS (
    SELECT DISTINCT id, host, ended_at FROM failures JOIN container_allocations USING (cluster_ts, app_id, attempt)
), links AS (
    SELECT DISTINCT a.id AS from_id, b.id AS to_id
    FROM hosted AS a JOIN hosted AS b USING (host)
    WHERE abs(date_diff('millisecond', a.ended_at, b.ended_at)) <= 60000
), reached AS (
    SELECT id, id AS other FROM failures
    UNION
    SELECT to_id, other FROM reached JOIN links ON id = from_id AND other < to_id
)
SELECT cluster_ts, app_id, attempt, incident, count(*) OVER same_incident AS incident_attempts,
       min(ended_at) OVER same_incident AS first_failed_at, max(ended_at) OVER same_incident AS last_failed_at
FROM failures JOIN (SELECT id, array_to_string(min(other), '_') AS incident FROM reached GROUP BY id) USING (id)
WINDOW same_incident AS (PARTITION BY incident)
