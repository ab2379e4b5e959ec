SELECT template, count(*) AS entries,
       count(DISTINCT (cluster_ts, app_id, attempt)) FILTER (NOT succeeded) AS failed_attempts,
       count(DISTINCT (cluster_ts, app_id, attempt)) FILTER (succeeded) AS succeeded_attempts,
       ((failed_attempts + 1) / (SELECT count(*) + 2 FROM driver_signals WHERE NOT succeeded))
       / ((succeeded_attempts + 1) / (SELECT count(*) + 2 FROM driver_signals WHERE succeeded)) AS failure_lift
FROM templated_entries JOIN driver_signals USING (cluster_ts, app_id, attempt)
GROUP BY template
