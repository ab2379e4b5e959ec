-- Every line without carriage returns, with the real time that it begins with.
SELECT *, CASE WHEN regexp_matches(line, '^\d{4}-\d\d-\d\d \d\d:\d\d:\d\d,\d{3}') AND line NOT LIKE '0000%'
               THEN try_strptime(line[1:23], '%Y-%m-%d %H:%M:%S,%g') END AS logged_at
FROM (SELECT row_number() OVER () AS row_no, line_id, log_file, arrived_at,
             replace(value, chr(13), '') AS line FROM rm_log)
