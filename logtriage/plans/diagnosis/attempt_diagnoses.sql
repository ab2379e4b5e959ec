SELECT * FROM launch_and_fetch_failures
UNION ALL SELECT * FROM driver_failures
UNION ALL SELECT * FROM stage_failures
UNION ALL SELECT * EXCLUDE (executor_no) FROM executor_failures
