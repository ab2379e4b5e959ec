SELECT error_type, coalesce(array_to_string(frames[1:5], ' '), '') AS top_frames, count(*) AS traces,
       count(DISTINCT (cluster_ts, app_id, attempt)) AS attempts, count(DISTINCT (cluster_ts, app_id)) AS applications
FROM block_frames
GROUP BY ALL
