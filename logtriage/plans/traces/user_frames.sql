WITH candidates AS (
    SELECT *, try_cast(regexp_extract(line, replace(closure_pattern, 'PROGRAM', app_name), 1) AS INT) AS closure_line,
           try_cast(regexp_extract(line, replace(main_pattern, 'PROGRAM', app_name), 1) AS INT) AS main_line
    FROM block_lines JOIN driver_signals USING (cluster_ts, app_id, attempt) JOIN naming_conventions ON true
    WHERE contains(line, app_name)
), frames AS (
    SELECT cluster_ts, app_id, attempt, container_no, marker, above,
           if(closure_line IS NULL, 'main', 'closure') AS frame_kind, coalesce(closure_line, main_line) AS code_line
    FROM candidates
    WHERE code_line IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY cluster_ts, app_id, attempt, container_no, marker
                               ORDER BY frame_kind, line_no) = 1
)
SELECT exception_types.*, frame_kind, code_line,
       CASE WHEN contains(above, 'org.apache.spark') THEN 'spark' WHEN contains(above, 'scala.') THEN 'scala'
            ELSE 'unknown' END AS origin
FROM exception_types LEFT JOIN frames USING (cluster_ts, app_id, attempt, container_no, marker)
