"""Key columns for applications, attempts and containers.

Application numbers reset when the ResourceManager restarts, so every key includes its start time.
"""

APPLICATION_KEY = ["cluster_ts", "app_id"]
ATTEMPT_KEY = [*APPLICATION_KEY, "attempt"]
CONTAINER_KEY = [*ATTEMPT_KEY, "container_no"]

ATTEMPT_SCHEMA = "cluster_ts bigint, app_id int, attempt int"

FIRST_APP_ID = 0
LAST_APP_ID = 2**31 - 1
