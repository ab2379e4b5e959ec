SELECT cluster_ts, app_id, attempt, container_no, marker, error_type,
       list(frame_name ORDER BY line_no) FILTER (frame_name IS NOT NULL) AS frames
FROM block_lines
GROUP BY ALL
