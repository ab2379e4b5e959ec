SELECT cluster_ts, app_id, attempt, count(*) AS log_count, count(DISTINCT container_no) AS container_count,
       string_agg(log_text, E'\n\n' ORDER BY container_no, log_text) AS bundle
FROM container_log_ingest
GROUP BY ALL
