WITH losses AS (
    SELECT DISTINCT regexp_extract(line, '(?s)^.{24,}Node ([^:\s]+):\d+ changed from RUNNING to LOST', 1) AS lost_host,
           logged_at AS lost_at
    FROM rm_lines
    WHERE lost_host <> '' AND logged_at IS NOT NULL
)
SELECT lost_host AS host, lost_at, count(container_no) AS containers,
       count(DISTINCT (cluster_ts, app_id, attempt)) FILTER (attempt IS NOT NULL) AS attempts,
       count(DISTINCT (cluster_ts, app_id, attempt))
           FILTER (status = 'failed' AND ended_at BETWEEN lost_at AND lost_at + INTERVAL 10 MINUTE) AS failed_soon
FROM losses
LEFT JOIN container_spans ON host = lost_host AND allocated_at <= lost_at AND coalesce(released_at > lost_at, true)
LEFT JOIN attempt_history USING (cluster_ts, app_id, attempt)
GROUP BY lost_host, lost_at
