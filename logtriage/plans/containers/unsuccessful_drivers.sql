SELECT * FROM driver_logs WHERE NOT contains(log_text, 'INFO ApplicationMaster: Final app status: SUCCEEDED')
