SELECT cluster_ts, app_id, attempt, container_no, marker, origin FROM user_frames
