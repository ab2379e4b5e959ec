WITH headed AS (
    SELECT record_id, replace(value, chr(13), '') AS text,
           regexp_extract(split_part(text, chr(10), 1), '^.*container_(?:e(\d+)_)?(\d+)_(\d+)_(\d+)_(\d+) on (\S+)',
                          ['ep', 'ts', 'app', 'att', 'con', 'node']) AS id
    FROM container_records
)
SELECT record_id, try_cast(id.ts AS BIGINT) AS cluster_ts, try_cast(id.app AS INT) AS app_id,
       try_cast(id.att AS INT) AS attempt, try_cast(id.con AS INT) AS container_no,
       regexp_replace(id.node, '_\d+$', '') AS host,
       rtrim(regexp_replace(text, '^Container: ', ''), chr(10)) AS log_text
FROM headed
WHERE cluster_ts IS NOT NULL AND app_id IS NOT NULL AND attempt IS NOT NULL AND container_no IS NOT NULL
  AND (id.ep = '' OR try_cast(id.ep AS INT) IS NOT NULL)
