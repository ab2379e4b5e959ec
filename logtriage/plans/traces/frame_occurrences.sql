-- The exact counts that approx_frequent_frames estimates.
SELECT frame_name, count(*) AS occurrences FROM block_lines WHERE frame_name IS NOT NULL GROUP BY ALL
