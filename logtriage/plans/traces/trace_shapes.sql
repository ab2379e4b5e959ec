SELECT array_to_string(list_sort(list_distinct(frames)), ' ') AS shape, count(*) AS traces
FROM block_frames
WHERE frames IS NOT NULL
GROUP BY ALL
