WITH links AS (
    SELECT *, if(line_no = 2, error_type, split_part(line[12:], ':', 1)) AS link
    FROM block_lines
    WHERE line_no = 2 OR line_no > 2 AND starts_with(line, 'Caused by: ')
)
SELECT cluster_ts, app_id, attempt, container_no, marker, error_type, (count(*) - 1)::INT AS cause_count,
       arg_max(link, line_no) AS root_type, string_agg(link, ' > ' ORDER BY line_no) AS cause_chain
FROM links
GROUP BY ALL
