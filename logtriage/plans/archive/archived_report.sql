-- How the logs are stored changes no row.
SELECT * FROM failure_report
