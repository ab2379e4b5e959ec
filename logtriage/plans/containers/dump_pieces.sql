-- Carriage returns are dropped first, which leaves that character free to mark the cuts.
SELECT dump_id AS record_id, unnest(string_split(replace(text, E'\nContainer: ', E'\rContainer: '), chr(13))) AS value
FROM (SELECT dump_id, replace(content, chr(13), '') AS text FROM log_dumps)
