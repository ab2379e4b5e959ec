SELECT depth::INT AS depth, if(depth >= 1, queue, NULL) AS queue, if(depth >= 2, user_name, NULL) AS user_name,
       if(depth >= 3, category, NULL) AS category, count(*) AS failures,
       count(DISTINCT (cluster_ts, app_id)) AS applications, coalesce(sum(duration_ms), 0)::BIGINT AS failed_ms
FROM (SELECT *, unnest(range(4)) AS depth FROM categorized_failures)
GROUP BY ALL
