WITH all_lines AS (SELECT * FROM rm_log), all_records AS (SELECT * FROM container_records), first_load AS (
    WITH rm_log AS (SELECT * FROM all_lines WHERE arrived_at < '2025-03-12 00:00:00'),
         container_records AS (SELECT * FROM all_records WHERE arrived_at < '2025-03-12 00:00:00')
    SELECT * FROM ({{failure_report}})
), second_load AS (
    WITH rm_log AS (SELECT * FROM all_lines WHERE arrived_at < '2025-03-20 15:00:00'),
         container_records AS (SELECT * FROM all_records WHERE arrived_at < '2025-03-20 15:00:00')
    SELECT * FROM ({{failure_report}})
)
SELECT 1 AS load_no, * FROM first_load
UNION ALL SELECT 2, * FROM second_load
UNION ALL SELECT 3, * FROM failure_report
