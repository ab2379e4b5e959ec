SELECT *, log_level || ' ' || logger || ': ' || regexp_replace(message, '\S*\d\S*', '<*>', 'g') AS template
FROM log_entries
