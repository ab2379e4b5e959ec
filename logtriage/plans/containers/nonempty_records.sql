SELECT * FROM container_records WHERE length(value) > 0
