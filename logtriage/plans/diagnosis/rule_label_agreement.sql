SELECT rule_no, label, category, count(*) AS attempts,
       count(*) / sum(count(*)) OVER (PARTITION BY rule_no) AS rule_share,
       label = category AS agrees
FROM attempt_diagnoses JOIN attempt_labels USING (cluster_ts, app_id, attempt)
GROUP BY rule_no, label, category
