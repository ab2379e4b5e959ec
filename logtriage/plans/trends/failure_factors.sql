WITH taken AS (
    SELECT cluster_ts, app_id, attempt, status, user_name, queue, app_name, host,
           max(memory_mb) FILTER (container_no > 1) OVER (PARTITION BY cluster_ts, app_id, attempt) AS executor_mb
    FROM attempt_history
    LEFT JOIN driver_signals USING (cluster_ts, app_id, attempt)
    LEFT JOIN container_spans USING (cluster_ts, app_id, attempt)
    WHERE status <> 'open'),
cubed AS (
    SELECT user_name, queue, app_name, executor_mb, host,
           5 - bit_count(grouping(user_name, queue, app_name, executor_mb, host)) AS traits,
           count(DISTINCT (cluster_ts, app_id, attempt)) AS attempts,
           count(DISTINCT (cluster_ts, app_id, attempt)) FILTER (status = 'failed') AS failures
    FROM taken GROUP BY CUBE (user_name, queue, app_name, executor_mb, host)),
frequent AS (
    SELECT * FROM cubed
    WHERE traits = list_count([user_name, queue, app_name, executor_mb::VARCHAR, host])
      AND failures >= 5 AND 1000 * failures >= (SELECT max(failures) FROM cubed))
SELECT user_name, queue, app_name, executor_mb, host, attempts, failures, failures / attempts AS failure_rate,
       failures / attempts / (SELECT failures / attempts FROM cubed WHERE traits = 0) AS lift
FROM frequent c
WHERE traits > 0 AND NOT EXISTS (
    SELECT 1 FROM frequent p
    WHERE p.traits < c.traits AND 4 * c.failures * p.attempts < 5 * p.failures * c.attempts
      AND (p.user_name IS NULL OR p.user_name = c.user_name) AND (p.queue IS NULL OR p.queue = c.queue)
      AND (p.app_name IS NULL OR p.app_name = c.app_name) AND (p.executor_mb IS NULL OR p.executor_mb = c.executor_mb)
      AND (p.host IS NULL OR p.host = c.host))
