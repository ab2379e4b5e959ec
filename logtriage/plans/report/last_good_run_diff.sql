WITH compared AS (
    SELECT bad.cluster_ts, bad.app_id, bad.attempt,
           good.cluster_ts AS good_cluster_ts, good.app_id AS good_app_id, good.attempt AS good_attempt
    FROM job_runs AS bad JOIN job_runs AS good USING (user_name, app_name)
    WHERE bad.status = 'failed' AND good.status = 'succeeded' AND good.ended_at < bad.started_at
    QUALIFY row_number() OVER (PARTITION BY bad.cluster_ts, bad.app_id, bad.attempt
                               ORDER BY (good.ended_at, good.cluster_ts, good.app_id, good.attempt) DESC) = 1
)
SELECT *
FROM problem_templates
JOIN compared USING (cluster_ts, app_id, attempt)
ANTI JOIN problem_templates AS seen(good_cluster_ts, good_app_id, good_attempt)
     USING (good_cluster_ts, good_app_id, good_attempt, template)
