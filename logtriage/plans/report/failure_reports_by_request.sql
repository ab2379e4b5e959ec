SELECT request_id, failure_report.* FROM report_requests JOIN failure_report ON app_id BETWEEN range_start AND range_end
