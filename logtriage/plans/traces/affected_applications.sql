-- The exact counts that approx_affected_applications estimates.
SELECT error_type, period, count(DISTINCT (cluster_ts, app_id)) AS applications
FROM (SELECT *, unnest([strftime(arrived_at, '%Y-%m-%d'), 'all']) AS period FROM record_exceptions)
GROUP BY ALL
