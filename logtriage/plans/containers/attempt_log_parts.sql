WITH placed AS (
    SELECT *, coalesce(sum(strlen(log_text) + 2) OVER earlier_sections, 0)::BIGINT AS starts_at
    FROM container_log_ingest
    WINDOW earlier_sections AS (PARTITION BY cluster_ts, app_id, attempt ORDER BY container_no, log_text
                                ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
)
SELECT cluster_ts, app_id, attempt, min(starts_at) AS byte_offset,
       string_agg(log_text, E'\n\n' ORDER BY starts_at) AS part_text
FROM placed
GROUP BY cluster_ts, app_id, attempt, starts_at // (16 * 1024 * 1024)
