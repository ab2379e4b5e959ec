WITH relaxed AS (
    WITH naming_conventions AS (
        SELECT '^.+INFO SparkContext: Submitted application:.* (\w+)$' AS name_pattern,
               '^.+at (?:[\w.]+\.)?PROGRAM(?:\$\$anonfun\$\d+\.apply|\$\.\$anonfun\$main\$\d+)\(PROGRAM\.scala:(\d+)\)$'
                   AS closure_pattern,
               '^.+at (?:[\w.]+\.)?PROGRAM\$\.main\(PROGRAM\.scala:(\d+)\)$' AS main_pattern
    )
    SELECT * FROM ({{attempt_diagnoses}})
)
SELECT cluster_ts, app_id, attempt, earlier.category AS old_category, earlier.rule_no AS old_rule_no,
       relaxed.* EXCLUDE (cluster_ts, app_id, attempt)
FROM attempt_diagnoses AS earlier JOIN relaxed USING (cluster_ts, app_id, attempt)
WHERE earlier <> relaxed
