-- The exceptions of complete blocks in every record, chosen for its container or not.
SELECT DISTINCT record_id, arrived_at, cluster_ts, app_id,
       split_part(split_part(block_text, chr(10), 2), ':', 1) AS error_type
FROM (SELECT *, rtrim(regexp_replace(split_part(log_text, marker_text, 2), '(?s)\d\d/\d\d/\d\d \d\d:\d\d:\d\d.*', ''),
                      chr(10)) AS block_text
      FROM container_log_ingest JOIN error_markers ON contains(log_text, marker_text))
JOIN (SELECT DISTINCT record_id, arrived_at FROM container_records) USING (record_id)
WHERE contains(block_text, chr(10))
