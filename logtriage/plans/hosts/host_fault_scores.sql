WITH RECURSIVE kept AS (
    SELECT host, app_name, is_blamed::INT AS blame
    FROM executors_with_blame JOIN driver_signals USING (cluster_ts, app_id, attempt)
    WHERE app_name IS NOT NULL
), fitted AS (
    SELECT 0 AS iteration, host, count(*) AS executors, sum(blame)::BIGINT AS blamed, 0::DOUBLE AS expected_blamed,
           1::DOUBLE AS fault_factor
    FROM kept
    GROUP BY host
    UNION ALL
    SELECT iteration + 1, host, executors, blamed, sum(rate), (blamed + 1) / (sum(rate) + 1)
    FROM (SELECT *, sum(blame) OVER (PARTITION BY app_name) / sum(fault_factor) OVER (PARTITION BY app_name) AS rate
          FROM kept JOIN fitted USING (host)
          WHERE iteration < 10)
    GROUP BY iteration, host, executors, blamed
)
SELECT * EXCLUDE (iteration) FROM fitted WHERE iteration = 10
