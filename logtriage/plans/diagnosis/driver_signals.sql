WITH reasons AS (
    SELECT cluster_ts, app_id, attempt,
           arg_min(regexp_extract(line, '^.+INFO ApplicationMaster: Final app status: FAILED.+\(reason:.*?: (.*?):.+',
                                  1), line_no) AS reason
    FROM log_lines
    WHERE is_driver AND regexp_matches(line, '.INFO ApplicationMaster: Final app status: FAILED.+\(reason:.*: .*:.')
    GROUP BY ALL
), names AS (
    SELECT cluster_ts, app_id, attempt, arg_min(nullif(regexp_extract(line, name_pattern, 1), ''), line_no) AS app_name
    FROM log_lines JOIN naming_conventions ON true
    WHERE is_driver AND contains(line, 'Submitted application')
    GROUP BY ALL
)
SELECT cluster_ts, app_id, attempt, driver_no,
       contains(log_text, 'INFO ApplicationMaster: Final app status: SUCCEEDED') AS succeeded,
       contains(log_text, 'ERROR Utils: Uncaught exception in thread task-result-getter-') AS getter_error,
       contains(log_text, 'is bigger than spark.driver.maxResultSize') AS result_too_large,
       coalesce(reason, 'Exception') AS am_exception, app_name
FROM driver_logs LEFT JOIN reasons USING (cluster_ts, app_id, attempt)
LEFT JOIN names USING (cluster_ts, app_id, attempt)
