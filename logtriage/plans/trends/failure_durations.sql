-- The exact distribution that approx_time_to_failure summarizes.
SELECT category, list(duration_ms ORDER BY duration_ms) AS durations
FROM categorized_failures
WHERE duration_ms IS NOT NULL
GROUP BY category
