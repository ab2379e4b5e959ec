WITH parsed AS (
    SELECT *,
           regexp_extract(line, '^(\d\d/\d\d/\d\d \d\d:\d\d:\d\d) (TRACE|DEBUG|INFO|WARN|ERROR|FATAL) ([^:\s]+): (.*)',
                          ['stamp', 'level', 'logger', 'message']) AS entry,
           entry['stamp'] <> '' AS opens
    FROM log_lines
), numbered AS (
    SELECT *, sum(opens::INT) OVER (PARTITION BY cluster_ts, app_id, attempt, container_no
                                    ORDER BY line_no)::INT AS entry_no
    FROM parsed
)
SELECT cluster_ts, app_id, attempt, container_no, entry_no,
       try_strptime('20' || max(entry.stamp), '%Y/%m/%d %H:%M:%S') AS logged_at,
       max(entry.level) AS log_level, max(entry.logger) AS logger, max(entry.message) AS message,
       string_agg(line, chr(10) ORDER BY line_no) FILTER (NOT opens) AS details
FROM numbered
WHERE entry_no > 0
GROUP BY ALL
