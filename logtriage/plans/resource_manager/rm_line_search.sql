SELECT line_id, log_file, line AS line_text
FROM rm_lines
WHERE regexp_full_match(line, '(?s)[0-9].* (WARN|ERROR) .*(exit status: -?[0-9]+|broke off)')
