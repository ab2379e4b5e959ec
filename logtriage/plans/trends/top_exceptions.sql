SELECT category, row_number() OVER (PARTITION BY category ORDER BY count(*) DESC, exception)::INT AS rank_no, exception,
       count(*) AS attempts, count(DISTINCT (cluster_ts, app_id)) AS applications,
       count(*) / sum(count(*)) OVER (PARTITION BY category) AS category_share
FROM attempt_diagnoses
GROUP BY category, exception
QUALIFY rank_no <= 5
