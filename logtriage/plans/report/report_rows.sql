SELECT * FROM failure_report
