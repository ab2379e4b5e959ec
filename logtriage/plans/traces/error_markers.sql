SELECT * FROM (VALUES ('getter', 'ERROR Utils: Uncaught exception in thread task-result-getter-'),
                      ('context', 'ERROR SparkContext'),
                      ('master', 'ERROR ApplicationMaster'),
                      ('executor', 'ERROR Executor')) AS markers(marker, marker_text)
