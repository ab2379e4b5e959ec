SELECT *, gb_hours / nullif(sum(gb_hours) OVER (), 0) AS share_of_waste
FROM (SELECT user_name, category, count(DISTINCT (cluster_ts, app_id, attempt)) AS attempts, count(*) AS containers,
             sum(memory_mb / 1024 * date_diff('millisecond', allocated_at, released_at) / 3600000) AS gb_hours
      FROM container_spans JOIN categorized_failures USING (cluster_ts, app_id, attempt)
      WHERE memory_mb IS NOT NULL AND released_at IS NOT NULL AND user_name IS NOT NULL
      GROUP BY ALL)
