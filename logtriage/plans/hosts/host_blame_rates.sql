SELECT host, rack, count(*) AS executors, count(*) FILTER (is_blamed) AS blamed, blamed / executors AS blame_rate,
       (blamed - executors * p) / nullif(sqrt(executors * p * (1 - p)), 0) AS z_score
FROM (SELECT *, avg(is_blamed::INT) OVER () AS p FROM executors_with_blame) LEFT JOIN cluster_nodes USING (host)
GROUP BY host, rack, p
