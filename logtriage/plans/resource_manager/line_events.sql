-- One row per line and kind of event that it fits.
WITH matched AS (
    SELECT *, 'start' AS kind, unnest(regexp_extract(line,
        '(?s)^(\d{4}-\d\d-\d\d \d\d:\d\d:\d\d,\d{3}).+appattempt_(\d+)_(\d+)_(\d+)\D.*from ALLOCATED to LAUNCHED',
        ['event_time', 'ts', 'app', 'att']))
    FROM rm_lines WHERE contains(line, 'LAUNCHED')
    UNION ALL BY NAME
    SELECT *, 'activation' AS kind, unnest(regexp_extract(line,
        '(?s)^.+java:activateApplications\(\d+\)\).+application_(\d+)_(\d+) from user: (\S+)'
        || '(?: activated in queue: (\S+))?',
        ['ts', 'app', 'user_name', 'queue']))
    FROM rm_lines WHERE contains(line, 'activateApplications')
    UNION ALL BY NAME
    SELECT *, 'allocation' AS kind, unnest(regexp_extract(line,
        '(?s)^.+FiCaSchedulerNode\.java:allocateContainer\(\d+\)\).+container_(?:e(\d+)_)?(\d+)_(\d+)_(\d+)_(\d+)'
        || '\D.*host ([^:\s]+)',
        ['ep', 'ts', 'app', 'att', 'con', 'host']))
    FROM rm_lines WHERE contains(line, 'allocateContainer')
    UNION ALL BY NAME
    SELECT *, 'end' AS kind, unnest(regexp_extract(line,
        '(?s)^(\d{4}-\d\d-\d\d \d\d:\d\d:\d\d,\d{3}).+appattempt_(\d+)_(\d+)_(\d+)\D.*from FINAL_SAVING to (\S+)',
        ['event_time', 'ts', 'app', 'att', 'final_state']))
    FROM rm_lines WHERE contains(line, 'FINAL_SAVING')
    UNION ALL BY NAME
    SELECT *, 'exit' AS kind, unnest(regexp_extract(line,
        '(?s)^.+\(RMAppAttemptImpl\.java:rememberTargetTransitionsAndStoreState\(\d+\)\).+appattempt_(\d+)_(\d+)_(\d+)'
        || '\D.*exit status: (-?\d+)$',
        ['ts', 'app', 'att', 'code']))
    FROM rm_lines WHERE contains(line, 'exit status')
), typed AS (
    SELECT * REPLACE (nullif(queue, '') AS queue),
           try_cast(ts AS BIGINT) AS cluster_ts, try_cast(app AS INT) AS app_id, try_cast(att AS INT) AS attempt,
           try_cast(con AS INT) AS container_no, try_cast(ep AS INT) AS epoch, try_cast(code AS INT) AS exit_code
    FROM matched
)
SELECT * EXCLUDE (ts, app, att, con, ep, code)
FROM typed
WHERE cluster_ts IS NOT NULL AND app_id IS NOT NULL
  AND (att IS NULL) = (attempt IS NULL) AND (con IS NULL) = (container_no IS NULL)
  AND (nullif(ep, '') IS NULL) = (epoch IS NULL) AND (code IS NULL) = (exit_code IS NULL)
