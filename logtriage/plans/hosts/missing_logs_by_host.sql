SELECT host, rack, count(*) AS containers, count(*) FILTER (copies IS NULL) AS missing_logs,
       missing_logs / containers AS missing_share
FROM (SELECT DISTINCT * EXCLUDE (epoch) FROM container_allocations)
SEMI JOIN attempt_outcomes USING (cluster_ts, app_id, attempt)
LEFT JOIN container_logs USING (cluster_ts, app_id, attempt, container_no)
LEFT JOIN cluster_nodes USING (host)
GROUP BY host, rack
