WITH firsts AS (
    SELECT cluster_ts, app_id, attempt, container_no, min(line_no)::INT AS line_no, arg_min(line, line_no) AS error_line
    FROM log_lines
    WHERE regexp_full_match(line, '\d\d/\d\d/\d\d \d\d:\d\d:\d\d ERROR .+')
    GROUP BY ALL
)
SELECT cluster_ts, app_id, attempt, container_no, line_no, error_line,
       CASE WHEN line_no = 1 THEN ''
            ELSE array_to_string(string_split(log_text, chr(10))[greatest(line_no - 3, 1):line_no - 1], chr(10))
       END AS lines_before
FROM container_logs LEFT JOIN firsts USING (cluster_ts, app_id, attempt, container_no)
