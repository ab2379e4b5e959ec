SELECT cluster_ts, app_id, attempt, container_no, marker, error_type FROM error_blocks WHERE complete
