SELECT cluster_ts, app_id, attempt, container_no,
       container_no = min(container_no) OVER (PARTITION BY cluster_ts, app_id, attempt) AS is_driver,
       count(*) OVER same_container AS copies,
       len(regexp_extract_all(log_text, '(?m)^\d\d/\d\d/\d\d \d\d:\d\d:\d\d'))::INT AS timed_lines,
       log_text
FROM container_log_ingest
WINDOW same_container AS (PARTITION BY cluster_ts, app_id, attempt, container_no)
QUALIFY row_number() OVER (same_container ORDER BY timed_lines DESC, md5(log_text)) = 1
