SELECT container_spans.*, container_no IS NOT DISTINCT FROM executor_no AS is_blamed
FROM container_spans LEFT JOIN executor_failures USING (cluster_ts, app_id, attempt)
WHERE container_no > 1
