SELECT cluster_ts, app_id, attempt,
       string_agg(container_no || '@' || host, ',' ORDER BY container_no, host) AS containers
FROM container_allocations
GROUP BY ALL
