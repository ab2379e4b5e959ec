WITH placed AS (
    SELECT cluster_ts, app_id, attempt, container_no, host,
           try_cast(regexp_extract(line, '<memory:(\d+),', 1) AS INT) AS memory_mb, logged_at AS allocated_at
    FROM line_events
    WHERE kind = 'allocation' AND logged_at IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY cluster_ts, app_id, attempt, container_no ORDER BY logged_at, line) = 1
), releases AS (
    SELECT logged_at, try_cast(id.ts AS BIGINT) AS cluster_ts, try_cast(id.app AS INT) AS app_id,
           try_cast(id.att AS INT) AS attempt, try_cast(id.con AS INT) AS container_no
    FROM (SELECT logged_at,
                 regexp_extract(line, '(?s)^.{24,}Released container container_(?:e(\d+)_)?(\d+)_(\d+)_(\d+)_(\d+)',
                                ['ep', 'ts', 'app', 'att', 'con']) AS id
          FROM rm_lines)
    WHERE id.ep = '' OR try_cast(id.ep AS INT) IS NOT NULL
)
SELECT placed.*,
       coalesce(min(logged_at) FILTER (logged_at >= allocated_at),
                min(ended_at) FILTER (ended_at >= allocated_at)) AS released_at
FROM placed
LEFT JOIN releases USING (cluster_ts, app_id, attempt, container_no)
LEFT JOIN attempt_history USING (cluster_ts, app_id, attempt)
GROUP BY ALL
