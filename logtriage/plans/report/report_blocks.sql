WITH listings AS (
    SELECT cluster_ts, app_id, attempt,
           string_agg('container_' || coalesce(printf('e%02d_', epoch), '')
                      || printf('%d_%04d_%02d_%d -> %s', cluster_ts, app_id, attempt, container_no, host) || chr(10),
                      ', ' ORDER BY container_no, host, epoch NULLS FIRST) AS listing
    FROM container_allocations
    GROUP BY ALL
), blocks AS (
    SELECT cluster_ts, app_id, attempt,
           concat_ws(chr(10), printf('AppAttempt : appattempt_%d_%04d_%06d', cluster_ts, app_id, attempt),
                     'User : ' || user_name, 'StartTime : ' || start_time, 'EndTime : ' || end_time,
                     'Containers : ' || listing, 'ErrorCategory : ' || category, 'Exception : ' || exception,
                     'Stage : ' || stage, 'SourceCodeLine : ' || source_line, '', '', '') AS block_text
    FROM failure_report JOIN listings USING (cluster_ts, app_id, attempt)
)
SELECT row_number() OVER (ORDER BY cluster_ts, app_id, attempt, block_text) AS block_no, * FROM blocks
