-- The unsuccessful attempts that the first four rules leave open, with their first failed stage.
SELECT *
FROM driver_signals
ANTI JOIN launch_and_fetch_failures USING (cluster_ts, app_id, attempt)
LEFT JOIN failed_stages USING (cluster_ts, app_id, attempt)
WHERE NOT succeeded
