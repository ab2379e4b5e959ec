WITH container_records AS (SELECT * FROM dump_pieces)
SELECT record_id AS dump_id, * EXCLUDE (record_id) FROM ({{container_log_ingest}})
