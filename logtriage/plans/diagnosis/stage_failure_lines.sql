-- Every line of a Spark driver's log that reports a failed stage.
SELECT cluster_ts, app_id, attempt, line_no, try_cast(m.stage AS INT) AS stage,
       try_cast(m.call_line AS INT) AS stage_line, m.rest AS stage_message,
       try_cast(regexp_extract(m.rest, '^.+container_(?:e\d+_)?\d+_\d+_\d+_(\d+)\D', 1) AS INT) AS executor_no
FROM (SELECT *, regexp_extract(line, '^.+INFO DAGScheduler:.+Stage (\d+) \(.+:(\d+)\) failed in(.*)',
                               ['stage', 'call_line', 'rest']) AS m
      FROM log_lines
      WHERE is_driver)
WHERE stage IS NOT NULL AND stage_line IS NOT NULL
