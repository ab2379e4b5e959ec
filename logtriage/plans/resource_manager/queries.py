"""Queries for the events, attempts and containers recorded in the ResourceManager log."""

from pyspark.sql import DataFrame, SparkSession

from logtriage.analytics import lifecycle, quality
from logtriage.distributed.copies import count_duplicates, expand_duplicates
from logtriage.keys import FIRST_APP_ID, LAST_APP_ID
from logtriage.operators import attempts, events
from logtriage.operators.report import report_table
from logtriage.plans.inputs import ClusterInputs, Inputs

EXIT_OR_CALL_FAILURE_PATTERN = (
    "[0-9].* (WARN|ERROR) .*(exit status: -?[0-9]+|broke off)"
)


def attempt_starts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each attempt's launch time, one row per launch line."""
    return events.attempt_starts(Inputs(spark, data_dir).lines)


def get_app_activations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each application activation event with its user."""
    return events.app_activations(Inputs(spark, data_dir).lines)


def get_application_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return distinct application-user pairs; an application logged under two users has two rows."""
    return attempts.distinct_app_users(get_app_activations(spark, data_dir))


def get_container_allocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each allocated container and its host, one row per allocation line."""
    return events.container_allocations(Inputs(spark, data_dir).lines)


def get_attempt_ends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each attempt's end time and final state, one row per end line."""
    return events.attempt_ends(Inputs(spark, data_dir).lines)


def get_attempt_exit_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each attempt's exit code, one row per exit line."""
    return events.attempt_exit_codes(Inputs(spark, data_dir).lines)


def get_attempt_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each attempt's final state and exit code, with a failure flag."""
    return expand_duplicates(
        attempts.attempt_outcomes(_tally(spark, data_dir, "end", "exit"))
    )


def get_failed_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the end time of each failed attempt outcome."""
    return expand_duplicates(
        attempts.failed_attempt_outcomes(_tally(spark, data_dir, "end", "exit"))
    )


def get_attempt_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the start and end times of each failed attempt."""
    return expand_duplicates(
        attempts.failed_attempt_spans(_tally(spark, data_dir, "start", "end", "exit"))
    )


def get_containers_per_attempt(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the containers and hosts of every attempt, regardless of outcome."""
    allocations = count_duplicates(get_container_allocations(spark, data_dir))
    return attempts.containers_as_text(attempts.containers_per_attempt(allocations))


def get_spans_with_containers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return failed attempts with their containers, including attempts with no known user."""
    event_counts = _tally(spark, data_dir, "start", "allocation", "end", "exit")
    return report_table(
        attempts.with_containers(
            attempts.failed_attempt_spans(event_counts), event_counts
        )
    )


def get_spans_with_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return failed attempts with their user, including attempts with no allocated container."""
    event_counts = _tally(spark, data_dir, "start", "activation", "end", "exit")
    return expand_duplicates(
        attempts.with_users(attempts.failed_attempt_spans(event_counts), event_counts)
    )


def failed_attempts(
    spark: SparkSession,
    data_dir: str,
    first_app: int = FIRST_APP_ID,
    last_app: int = LAST_APP_ID,
) -> DataFrame:
    """Return the failed attempts in an application ID range, with user, start time, end time and containers."""
    event_counts = attempts.count_events(
        events.filter_by_app_range(Inputs(spark, data_dir).events, first_app, last_app)
    )
    return report_table(attempts.failed_attempts(event_counts))


def rm_line_search(
    spark: SparkSession, data_dir: str, pattern: str = EXIT_OR_CALL_FAILURE_PATTERN
) -> DataFrame:
    """Return the log lines that fully match the regex."""
    return events.matching_lines(Inputs(spark, data_dir).lines, pattern).select(
        "line_id", "log_file", "line_text"
    )


def attempt_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one typed row per attempt, whether it succeeded, failed or is still in progress."""
    return Inputs(spark, data_dir).history


def container_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each container's host, memory and lifetime."""
    return ClusterInputs(spark, data_dir).spans


def state_dwell_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the time attempts spend in each state, grouped by state and next state."""
    return lifecycle.state_dwell_times(Inputs(spark, data_dir).lines)


def rm_log_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each log file's duplicate, blank, malformed and late lines, which the report does not flag."""
    return quality.rm_log_quality(Inputs(spark, data_dir).lines)


def _tally(spark: SparkSession, data_dir: str, *kinds: str) -> DataFrame:
    return attempts.count_events(
        events.rm_events(
            Inputs(spark, data_dir).lines, events.get_report_formats(*kinds)
        )
    )
