WITH losses AS (
    SELECT cluster_ts, app_id, attempt, try_cast(loss.stage AS INT) AS stage, try_cast(loss.task AS INT) AS task,
           loss.host
    FROM (SELECT *, regexp_extract(line,
              '^.+WARN TaskSetManager: Lost task (\d+)\.\d+ in stage (\d+)\.\d+ \(TID \d+, ([^,\s]+), executor \d+\)',
              ['task', 'stage', 'host']) AS loss
          FROM log_lines
          WHERE is_driver)
), weighed AS (
    SELECT *, count(*) OVER (PARTITION BY cluster_ts, app_id, attempt, stage, task) AS task_losses
    FROM losses
    WHERE stage IS NOT NULL AND task IS NOT NULL
)
SELECT cluster_ts, app_id, attempt, stage, count(*) AS losses, count(DISTINCT task) AS tasks,
       count(DISTINCT host) AS hosts,
       first(task ORDER BY task_losses DESC, task) AS worst_task, max(task_losses) AS worst_task_losses, succeeded
FROM weighed JOIN driver_signals USING (cluster_ts, app_id, attempt)
GROUP BY ALL
