WITH notices AS (
    SELECT *, regexp_extract(line,
        '^.+WARN YarnAllocator: container_(?:e(\d+)_)?(\d+)_(\d+)_(\d+)_(\d+) stopped over its memory limit: '
        || '(\d+) MB used of (\d+) MB',
        ['ep', 'ts', 'app', 'att', 'con', 'used', 'allowed']) AS n
    FROM log_lines
    WHERE is_driver
), first_notices AS (
    SELECT cluster_ts, app_id, attempt, try_cast(n.used AS INT) AS used_mb, try_cast(n.allowed AS INT) AS limit_mb
    FROM notices
    WHERE try_cast(n.ts AS BIGINT) IS NOT NULL
      AND list_count(try_cast(['0' || n.ep, n.app, n.att, n.con, n.used, n.allowed] AS INT[])) = 6
    QUALIFY row_number() OVER (PARTITION BY cluster_ts, app_id, attempt, try_cast(n.con AS INT) ORDER BY line_no) = 1
)
SELECT app_name, limit_mb, count(*) AS kills, count(DISTINCT (cluster_ts, app_id, attempt)) AS attempts,
       list(used_mb ORDER BY used_mb)[(count(*) + 1) // 2] AS median_used_mb, max(used_mb) AS max_used_mb
FROM first_notices JOIN driver_signals USING (cluster_ts, app_id, attempt)
WHERE app_name IS NOT NULL
GROUP BY app_name, limit_mb
