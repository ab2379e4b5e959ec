SELECT block_text FROM report_blocks
