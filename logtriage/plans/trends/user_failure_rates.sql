WITH favourites AS (
    SELECT user_name, category AS top_category
    FROM categorized_failures
    WHERE category > 0
    GROUP BY user_name, category
    QUALIFY row_number() OVER (PARTITION BY user_name ORDER BY count(*) DESC, category) = 1
)
SELECT user_name, count(DISTINCT (cluster_ts, app_id)) AS applications, count(*) AS attempts,
       count(*) FILTER (status = 'failed') AS failures, failures / attempts AS failure_rate, top_category
FROM attempt_history LEFT JOIN favourites USING (user_name)
WHERE user_name IS NOT NULL AND status <> 'open'
GROUP BY user_name, top_category
