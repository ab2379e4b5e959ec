-- Every pair of an unlabeled and a labeled failure that share a template; similar_labeled_failures picks the best.
WITH members AS (
    SELECT cluster_ts, app_id, attempt, label, template,
           count(*) OVER (PARTITION BY cluster_ts, app_id, attempt) AS size
    FROM problem_templates
    SEMI JOIN attempt_diagnoses USING (cluster_ts, app_id, attempt)
    LEFT JOIN attempt_labels USING (cluster_ts, app_id, attempt)
)
SELECT a.cluster_ts, a.app_id, a.attempt, b.cluster_ts AS match_cluster_ts, b.app_id AS match_app_id,
       b.attempt AS match_attempt, b.label AS match_label, count(*) / (max(a.size + b.size) - count(*)) AS similarity
FROM members AS a JOIN members AS b USING (template)
WHERE a.label IS NULL AND b.label IS NOT NULL
GROUP BY ALL
