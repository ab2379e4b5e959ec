SELECT log_file, count(*) AS row_count, count(*) - count(DISTINCT line_id) AS repeated_rows,
       count(*) FILTER (line IS NULL OR regexp_full_match(line, '[[:space:]]*')) AS blank_rows,
       count(*) FILTER (regexp_matches(line, '[^[:space:]]') AND logged_at IS NULL) AS undated_rows,
       count(*) FILTER (row_no IN (SELECT row_no FROM line_events)) AS event_rows,
       count(*) FILTER (arrived_at > logged_at + INTERVAL 10 MINUTE) AS late_rows
FROM rm_lines
GROUP BY log_file
