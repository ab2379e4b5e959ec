"""Base tables for all rates and trends, with one row per attempt or container regardless of outcome.

Unlike the report, these tables deduplicate lines and resolve conflicts by taking the earliest or smallest value.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logtriage import formats
from logtriage.distributed.checkpoints import materialize
from logtriage.distributed.joins import lookup
from logtriage.functions.times import millis_between, parse_rm_time
from logtriage.keys import APPLICATION_KEY, ATTEMPT_KEY, CONTAINER_KEY
from logtriage.operators.attempts import has_failure_signal
from logtriage.operators.events import REPORT_FORMATS, filter_by_kind, rm_events

UNDIAGNOSED = 0
JOB_KEY = ["user_name", "app_name"]

PLACEMENT_FORMATS = {"allocation": formats.ALLOCATION.with_text()}
_CLUSTER_FORMATS = {
    **REPORT_FORMATS,
    **PLACEMENT_FORMATS,
    "release": formats.RELEASE,
    "node_loss": formats.NODE_LOSS,
}


def cluster_events(lines: DataFrame) -> DataFrame:
    """Parse and materialize the report's events plus releases and node losses, for jobs that track containers."""
    return materialize(rm_events(lines, _CLUSTER_FORMATS))


def attempt_progress(events: DataFrame) -> DataFrame:
    """Aggregate events by attempt. The row with a null ``attempt`` holds the application's user and queue."""
    event_ts = parse_rm_time("event_time")
    return events.groupBy(*ATTEMPT_KEY).agg(
        F.min(F.when(F.col("kind") == "start", event_ts)).alias("started_at"),
        F.min(F.when(F.col("kind") == "end", event_ts)).alias("ended_at"),
        *[
            F.expr(f"bool_or(kind = '{kind}') AS has_{kind}")
            for kind in ("start", "allocation", "end", "exit")
        ],
        F.bool_or(has_failure_signal().eqNullSafe(True)).alias("has_failure"),
        F.min("user_name").alias("user_name"),
        F.min("queue").alias("queue"),
    )


def attempt_history(events: DataFrame) -> DataFrame:
    """Return each attempt's user, queue, timings and ``status``.

    The status is "open" until both the end and exit events are logged, then "failed" or "succeeded".
    """
    progress = materialize(attempt_progress(events))
    app_owners = progress.filter("attempt IS NULL").select(
        *APPLICATION_KEY, "user_name", "queue"
    )
    attempts = progress.filter("attempt IS NOT NULL").drop("user_name", "queue")
    elapsed_ms = millis_between(F.col("started_at"), F.col("ended_at"))
    return lookup(attempts, app_owners, APPLICATION_KEY, "left").select(
        *ATTEMPT_KEY,
        "user_name",
        "queue",
        F.expr(
            "CASE WHEN NOT (has_end AND has_exit) THEN 'open' WHEN has_failure THEN 'failed' ELSE 'succeeded' END"
        ).alias("status"),
        "started_at",
        "ended_at",
        F.when(elapsed_ms >= 0, elapsed_ms).alias("duration_ms"),
    )


def failed(history: DataFrame) -> DataFrame:
    return history.filter("status = 'failed'")


def finished(history: DataFrame) -> DataFrame:
    return history.filter("status <> 'open'")


def with_category(attempts: DataFrame, diagnoses: DataFrame) -> DataFrame:
    """Add each attempt's error ``category``, defaulting to 0 when there is no diagnosis."""
    return attempts.join(
        diagnoses.select(*ATTEMPT_KEY, "category"), ATTEMPT_KEY, "left"
    ).fillna({"category": UNDIAGNOSED})


def job_runs(history: DataFrame, app_names: DataFrame) -> DataFrame:
    """Return the finished attempts that belong to a recurring job, identified by ``user_name`` and ``app_name``."""
    named_attempts = app_names.filter("app_name IS NOT NULL").select(
        *ATTEMPT_KEY, "app_name"
    )
    return (
        finished(history)
        .filter("user_name IS NOT NULL")
        .join(named_attempts, ATTEMPT_KEY)
    )


def container_placements(events: DataFrame) -> DataFrame:
    """Return each container's ``host``, ``memory_mb`` and ``allocated_at`` from its earliest timestamped allocation."""
    allocations = filter_by_kind(events, "allocation").filter(
        parse_rm_time("line_text").isNotNull()
    )
    # Each line starts with its timestamp, so the lexicographic minimum is also the earliest.
    earliest = allocations.groupBy(*CONTAINER_KEY).agg(
        F.min(F.struct("line_text", "host")).alias("earliest")
    )
    memory = F.regexp_extract("earliest.line_text", formats.ALLOCATED_MEMORY, 1)
    return earliest.select(
        *CONTAINER_KEY,
        "earliest.host",
        memory.try_cast("int").alias("memory_mb"),
        parse_rm_time("earliest.line_text").alias("allocated_at"),
    )


def container_spans(events: DataFrame, history: DataFrame) -> DataFrame:
    """Return placements with ``released_at``: the first release, else the attempt's end, or null if still running."""
    # Allocation rows are placeholders for missing releases, so an inner join (which can be split) drops no containers.
    releases = (
        events.filter("kind IN ('allocation', 'release')")
        .select(*CONTAINER_KEY, parse_rm_time("event_time").alias("released_at"))
        .distinct()
    )
    spans = (
        lookup(releases, container_placements(events), CONTAINER_KEY)
        .groupBy(*CONTAINER_KEY, "host", "memory_mb", "allocated_at")
        .agg(
            F.expr(
                "min(released_at) FILTER (WHERE released_at >= allocated_at) AS released_at"
            )
        )
    )
    return lookup(
        spans, history.select(*ATTEMPT_KEY, "ended_at"), ATTEMPT_KEY, "left"
    ).selectExpr(
        *CONTAINER_KEY,
        "host",
        "memory_mb",
        "allocated_at",
        "coalesce(released_at, if(ended_at >= allocated_at, ended_at, NULL)) AS released_at",
    )
