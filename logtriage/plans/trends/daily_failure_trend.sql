WITH daily AS (
    SELECT ended_at::DATE AS end_date, category, count(*) AS failures
    FROM categorized_failures
    WHERE ended_at IS NOT NULL
    GROUP BY ALL
)
SELECT *,
       failures / (SELECT count(*) FROM attempt_history
                   WHERE status <> 'open' AND ended_at::DATE = end_date) AS share_of_ended,
       (SELECT sum(failures)::BIGINT FROM daily AS recent
        WHERE recent.category = daily.category AND daily.end_date - recent.end_date BETWEEN 0 AND 6) AS failures_7d
FROM daily
