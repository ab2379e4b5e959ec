"""Derive failed attempts, with their user, start and end times and containers, from ResourceManager events.

An attempt requires all five event kinds, and a duplicate start, end or exit line duplicates its row. The steps use
deduplicated rows with a ``copies`` count (see ``logtriage.distributed.copies``) to avoid join fan-out on duplicates.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logtriage.distributed.checkpoints import materialize
from logtriage.distributed.copies import count_duplicates, join_counted
from logtriage.distributed.joins import lookup
from logtriage.formats import FAILED_STATE
from logtriage.keys import APPLICATION_KEY, ATTEMPT_KEY, ATTEMPT_SCHEMA
from logtriage.operators.events import filter_by_kind

ATTEMPT_COLUMNS = [*ATTEMPT_KEY, "user_name", "start_time", "end_time", "containers"]
SUMMARY_SCHEMA = f"{ATTEMPT_SCHEMA}, user_name string, start_time string, end_time string, container_count bigint"


def has_failure_signal() -> Column:
    """Check for a FAILED final state or a non-zero exit code. Either is enough, so a killed attempt can count as failed."""
    return (F.col("final_state") == FAILED_STATE) | (F.col("exit_code") != 0)


def count_events(events: DataFrame) -> DataFrame:
    """Deduplicate events with a ``copies`` count and materialize the result for reuse by downstream steps."""
    return materialize(count_duplicates(events))


def distinct_app_users(activations: DataFrame) -> DataFrame:
    """Return distinct (application, user) pairs, since an application is activated once per attempt."""
    return activations.select(*APPLICATION_KEY, "user_name").distinct()


def attempt_outcomes(event_counts: DataFrame) -> DataFrame:
    """Join each attempt's end and exit events and add a ``failed`` flag to every pair."""
    ends = filter_by_kind(event_counts, "end").selectExpr(
        *ATTEMPT_KEY, "event_time AS end_time", "final_state", "copies"
    )
    exits = filter_by_kind(event_counts, "exit").select(
        *ATTEMPT_KEY, "exit_code", "copies"
    )
    return join_counted(ends, exits, ATTEMPT_KEY).withColumn(
        "failed", has_failure_signal()
    )


def failed_attempt_outcomes(event_counts: DataFrame) -> DataFrame:
    return (
        attempt_outcomes(event_counts)
        .filter("failed")
        .select(*ATTEMPT_KEY, "end_time", "copies")
    )


def failed_attempt_spans(event_counts: DataFrame) -> DataFrame:
    """Return the start and end time of each failed attempt, exactly as logged."""
    starts = filter_by_kind(event_counts, "start").selectExpr(
        *ATTEMPT_KEY, "event_time AS start_time", "copies"
    )
    return join_counted(starts, failed_attempt_outcomes(event_counts), ATTEMPT_KEY)


def containers_per_attempt(allocations: DataFrame) -> DataFrame:
    """Collect each attempt's allocations, repeated ``copies`` times, into an array sorted by number, host and epoch."""
    repeated = F.array_repeat(
        F.struct("container_no", "host", "epoch"), F.col("copies").cast("int")
    )
    return allocations.groupBy(*ATTEMPT_KEY).agg(
        F.sort_array(F.flatten(F.collect_list(repeated))).alias("containers")
    )


def candidate_failed_attempts(event_counts: DataFrame) -> DataFrame:
    """Return the attempt key of each event with a failure signal. This is a superset of the failed attempts."""
    return event_counts.filter(has_failure_signal()).select(*ATTEMPT_KEY)


def with_containers(
    spans: DataFrame, event_counts: DataFrame, bucketed: bool = False
) -> DataFrame:
    """Add ``containers`` to failed attempts. Arrays are only built for attempts with a failure signal.

    If ``event_counts`` is ``bucketed`` by attempt, the joins are co-located, so no step up to this one shuffles.
    """
    join_fn = DataFrame.join if bucketed else lookup
    allocations = join_fn(
        filter_by_kind(event_counts, "allocation"),
        candidate_failed_attempts(event_counts).distinct(),
        ATTEMPT_KEY,
        "left_semi",
    )
    return spans.join(containers_per_attempt(allocations), ATTEMPT_KEY)


def with_users(spans: DataFrame, event_counts: DataFrame) -> DataFrame:
    return lookup(
        spans,
        distinct_app_users(filter_by_kind(event_counts, "activation")),
        APPLICATION_KEY,
    )


def failed_attempts(event_counts: DataFrame, bucketed: bool = False) -> DataFrame:
    """Return failed attempts with their user, start and end times, containers and ``copies`` count."""
    spans = with_containers(failed_attempt_spans(event_counts), event_counts, bucketed)
    return with_users(spans, event_counts).select(*ATTEMPT_COLUMNS, "copies")


def failed_attempt_summaries(events: DataFrame) -> DataFrame:
    """Return one row per failed attempt with its minimum user name, start time and end time, and its container count."""
    app_users = (
        filter_by_kind(events, "activation")
        .groupBy(*APPLICATION_KEY)
        .agg(F.min("user_name").alias("user_name"))
    )
    attempts = (
        events.filter("attempt IS NOT NULL")
        .groupBy(*ATTEMPT_KEY)
        .agg(
            F.expr("min(if(kind = 'start', event_time, NULL)) AS start_time"),
            F.expr("min(if(kind = 'end', event_time, NULL)) AS any_end"),
            F.expr(
                f"min(if(final_state = '{FAILED_STATE}', event_time, NULL)) AS failed_end"
            ),
            F.expr("bool_or(exit_code <> 0) AS exited_badly"),
            F.count_distinct("container_no").alias("container_count"),
        )
        .withColumn(
            "end_time",
            F.expr(
                "CASE WHEN exited_badly THEN any_end WHEN NOT exited_badly THEN failed_end END"
            ),
        )
        .filter(
            "start_time IS NOT NULL AND end_time IS NOT NULL AND container_count > 0"
        )
    )
    attempts_with_users = lookup(attempts, app_users, APPLICATION_KEY)
    return attempts_with_users.select(
        *ATTEMPT_KEY, "user_name", "start_time", "end_time", "container_count"
    )


def containers_as_text(attempts: DataFrame) -> DataFrame:
    """Format the ``containers`` array as a comma-separated string of ``number@host`` entries."""
    entries = F.transform(
        "containers",
        lambda container: F.concat_ws(
            "@", container["container_no"], container["host"]
        ),
    )
    return attempts.withColumn("containers", F.array_join(entries, ","))
