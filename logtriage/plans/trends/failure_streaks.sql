WITH neighboured AS (
    SELECT *, lag(status) OVER in_order AS last_status,
           if(lead(status) OVER in_order = 'succeeded', lead(ended_at) OVER in_order, NULL) AS next_success
    FROM job_runs
    WHERE ended_at IS NOT NULL
    WINDOW in_order AS (PARTITION BY user_name, app_name ORDER BY ended_at, cluster_ts, app_id, attempt)
), numbered AS (
    SELECT *, count(*) FILTER (last_status IS DISTINCT FROM 'failed')
              OVER (PARTITION BY user_name, app_name ORDER BY ended_at, cluster_ts, app_id, attempt)::INT AS streak_no
    FROM neighboured
    WHERE status = 'failed'
)
SELECT user_name, app_name, streak_no, count(*) AS failures, min(ended_at) AS first_failed_at,
       max(ended_at) AS last_failed_at,
       max(next_success) AS recovered_at, date_diff('millisecond', first_failed_at, recovered_at) AS recovery_ms
FROM numbered
GROUP BY user_name, app_name, streak_no
