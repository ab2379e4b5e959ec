WITH hourly AS (
    SELECT exception, date_trunc('hour', ended_at) AS hour_start, count(*) AS failures
    FROM categorized_failures
    WHERE ended_at IS NOT NULL AND category > 0
    GROUP BY ALL
)
SELECT hourly.*, coalesce(sum(earlier.failures), 0)::BIGINT AS previous_24h,
       hourly.failures >= 3 AND 6 * hourly.failures > previous_24h AS spike
FROM hourly
LEFT JOIN hourly AS earlier
  ON earlier.exception = hourly.exception AND date_diff('hour', earlier.hour_start, hourly.hour_start) BETWEEN 1 AND 24
GROUP BY hourly.exception, hourly.hour_start, hourly.failures
