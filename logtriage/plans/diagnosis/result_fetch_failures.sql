SELECT * FROM launch_and_fetch_failures WHERE rule_no IN (2, 3)
