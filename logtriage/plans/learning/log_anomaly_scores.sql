WITH steps AS (
    SELECT cluster_ts, app_id, attempt, container_no, succeeded, template,
           lead(template) OVER (PARTITION BY cluster_ts, app_id, attempt, container_no ORDER BY entry_no) AS successor
    FROM templated_entries JOIN driver_signals USING (cluster_ts, app_id, attempt)
), surprises AS (
    SELECT *, ln((count(*) FILTER (succeeded) OVER (PARTITION BY template)
                  + (SELECT count(DISTINCT template) + 1 FROM steps WHERE succeeded))
                 / (count(*) FILTER (succeeded) OVER (PARTITION BY template, successor) + 1)) AS surprise
    FROM steps
    WHERE successor IS NOT NULL
)
SELECT cluster_ts, app_id, attempt, container_no, count(*)::INT AS step_count, avg(surprise) AS mean_surprise,
       max(surprise) AS max_surprise
FROM surprises
GROUP BY ALL
