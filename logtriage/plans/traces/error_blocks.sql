SELECT cluster_ts, app_id, attempt, container_no, marker, contains(block_text, chr(10)) AS complete,
       CASE WHEN complete THEN split_part(split_part(block_text, chr(10), 2), ':', 1) END AS error_type, block_text
FROM (SELECT *, rtrim(regexp_replace(split_part(log_text, marker_text, 2), '(?s)\d\d/\d\d/\d\d \d\d:\d\d:\d\d.*', ''),
                      chr(10)) AS block_text
      FROM container_logs JOIN error_markers ON contains(log_text, marker_text))
