WITH held AS (
    SELECT queue, status, memory_mb, epoch_ms(allocated_at) AS from_ms,
           epoch_ms(coalesce(released_at,
                             (SELECT max(coalesce(released_at, allocated_at)) FROM container_spans))) AS until_ms
    FROM container_spans JOIN attempt_history USING (cluster_ts, app_id, attempt)
    WHERE memory_mb > 0),
pieces AS (
    SELECT queue, status, memory_mb, hour_ms,
           greatest(from_ms, hour_ms) AS begins, least(until_ms, hour_ms + 3600000) AS ends
    FROM (SELECT *, unnest(range(floor(from_ms / 3600000)::BIGINT * 3600000, until_ms, 3600000)) AS hour_ms
          FROM held WHERE from_ms < until_ms)),
totals AS (
    SELECT m.queue, m.hour_ms, m.begins, sum(p.memory_mb) AS total,
           sum(CASE WHEN p.status = 'failed' THEN 0 ELSE p.memory_mb END) AS without_failed
    FROM (SELECT DISTINCT queue, hour_ms, begins FROM pieces) m
    JOIN pieces p ON p.queue IS NOT DISTINCT FROM m.queue AND p.hour_ms = m.hour_ms
                 AND p.begins <= m.begins AND m.begins < p.ends
    GROUP BY ALL),
peaks AS (
    SELECT queue, hour_ms, max(total) AS peak, first(begins ORDER BY total DESC, begins) AS peak_ms,
           max(without_failed) AS without_failed
    FROM totals GROUP BY ALL)
SELECT p.queue, epoch_ms(p.hour_ms) AS hour_start, count(*) AS containers, peak::BIGINT AS peak_mb,
       epoch_ms(peak_ms) AS peak_at, without_failed::BIGINT AS peak_without_failed_mb,
       sum(memory_mb * (ends - begins)) / 3600000 AS mean_mb
FROM pieces p JOIN peaks k ON p.queue IS NOT DISTINCT FROM k.queue AND p.hour_ms = k.hour_ms
GROUP BY ALL
