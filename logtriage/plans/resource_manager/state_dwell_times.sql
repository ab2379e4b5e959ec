WITH moves AS (
    SELECT DISTINCT logged_at, try_cast(m.ts AS BIGINT) AS cluster_ts, try_cast(m.app AS INT) AS app_id,
           try_cast(m.att AS INT) AS attempt, m.from_state, m.to_state
    FROM (SELECT logged_at,
                 regexp_extract(line, '(?s)^.{24,}appattempt_(\d+)_(\d+)_(\d+) State change from (\S+) to (\S+)',
                                ['ts', 'app', 'att', 'from_state', 'to_state']) AS m
          FROM rm_lines)
    WHERE logged_at IS NOT NULL AND cluster_ts IS NOT NULL AND app_id IS NOT NULL AND attempt IS NOT NULL
), dwells AS (
    SELECT leaving.*, min(date_diff('millisecond', entering.logged_at, leaving.logged_at)) AS dwell_ms
    FROM moves AS leaving
    LEFT JOIN moves AS entering
      ON entering.cluster_ts = leaving.cluster_ts AND entering.app_id = leaving.app_id
     AND entering.attempt = leaving.attempt
     AND entering.to_state = leaving.from_state AND entering.logged_at <= leaving.logged_at AND entering <> leaving
    GROUP BY ALL
)
SELECT from_state, to_state, count(*) AS changes, count(dwell_ms) AS timed_changes, avg(dwell_ms) AS mean_ms,
       max(dwell_ms) AS max_ms
FROM dwells
GROUP BY ALL
