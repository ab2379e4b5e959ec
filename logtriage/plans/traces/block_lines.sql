-- Every line of every complete block, counted from 1, with the line above it and the frame that it names.
SELECT *, lag(line) OVER (PARTITION BY cluster_ts, app_id, attempt, container_no, marker ORDER BY line_no) AS above,
       nullif(regexp_extract(line, '^\s+at ([^\s(]+)\(', 1), '') AS frame_name
FROM (SELECT cluster_ts, app_id, attempt, container_no, marker, error_type,
             generate_subscripts(lines, 1) AS line_no, unnest(lines) AS line
      FROM (SELECT *, string_split(block_text, chr(10)) AS lines FROM error_blocks WHERE complete))
