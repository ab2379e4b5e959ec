WITH failures AS (
    SELECT cluster_ts, app_id, attempt, host, released_at AS failed_at
    FROM executor_failures JOIN container_spans USING (cluster_ts, app_id, attempt)
    WHERE container_no = executor_no AND released_at IS NOT NULL
), loads AS (
    SELECT failures.*, count(*) AS running_containers, coalesce(sum(memory_mb), 0)::BIGINT AS used_mb
    FROM failures JOIN container_spans USING (host)
    WHERE allocated_at <= failed_at AND coalesce(released_at >= failed_at, true)
    GROUP BY ALL
)
SELECT loads.*, if(memory_mb > 0, used_mb / memory_mb, NULL) AS used_share
FROM loads LEFT JOIN cluster_nodes USING (host)
