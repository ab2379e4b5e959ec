SELECT try_cast(split_part(attempt_id, '_', 2) AS BIGINT) AS cluster_ts,
       try_cast(split_part(attempt_id, '_', 3) AS INT) AS app_id,
       try_cast(split_part(attempt_id, '_', 4) AS INT) AS attempt,
       first(category ORDER BY labeled_at DESC NULLS LAST, label_id DESC) AS label
FROM triage_labels
WHERE regexp_full_match(attempt_id, 'appattempt_\d+_\d+_\d+') AND category BETWEEN 1 AND 9
GROUP BY ALL
