"""Root cause analysis for individual failures: event timeline, first error and diff against the last successful run.

``logs`` has one row per container with the relevant ``entry_lines`` (see ``operators.entries``).
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logtriage.distributed.checkpoints import materialize
from logtriage.distributed.joins import lookup
from logtriage.distributed.ordered import number_rows, running
from logtriage.formats import ERROR_LEVELS
from logtriage.functions import signals
from logtriage.keys import ATTEMPT_KEY
from logtriage.operators.containers import select_driver_logs, read_container_logs
from logtriage.operators.entries import (
    entry_lines_column,
    problem_lines_column,
    templates_per_attempt,
    parse_timestamped_entries,
)
from logtriage.operators.history import JOB_KEY, failed, job_runs
from logtriage.operators.signals import signal_columns

# Tie-break order for events with the same timestamp.
_TIMELINE_KINDS = ["allocated", "launched", "logged", "ended"]


def attempt_timeline(
    history: DataFrame, placements: DataFrame, sections: DataFrame
) -> DataFrame:
    """Return the allocation, launch, warning, error and end events of each failed attempt, numbered chronologically."""
    failures = materialize(
        failed(history).select(*ATTEMPT_KEY, "started_at", "ended_at")
    )
    allocation_events = placements.selectExpr(
        *ATTEMPT_KEY,
        "allocated_at AS happened_at",
        "'allocated' AS kind",
        "container_no",
        "host AS detail",
    )
    log_events = parse_timestamped_entries(
        read_container_logs(sections, problem_lines_column())
    ).selectExpr(
        *ATTEMPT_KEY,
        "logged_at AS happened_at",
        "'logged' AS kind",
        "container_no",
        "position",
        "message AS detail",
    )
    lifecycle_events = failures.selectExpr(
        *ATTEMPT_KEY,
        "stack(2, started_at, 'launched', ended_at, 'ended') AS (happened_at, kind)",
    ).filter("happened_at IS NOT NULL")
    events = (
        lookup(
            allocation_events.unionByName(log_events, allowMissingColumns=True),
            failures,
            ATTEMPT_KEY,
            "left_semi",
        )
        .unionByName(lifecycle_events, allowMissingColumns=True)
        .withColumn("kind_no", F.array_position(F.lit(_TIMELINE_KINDS), F.col("kind")))
    )
    numbered = number_rows(
        events,
        ATTEMPT_KEY,
        ["happened_at", "kind_no", "container_no", "position"],
        "step_no",
    )
    return numbered.select(
        *ATTEMPT_KEY,
        F.col("step_no").cast("int"),
        "happened_at",
        "kind",
        "container_no",
        "detail",
    )


def first_failing_container(sections: DataFrame) -> DataFrame:
    """Return the earliest error of each unsuccessful attempt, and whether it came from the blamed container."""
    stage_message = signals.failed_stage("log_text")["stage_message"].alias(
        "stage_message"
    )
    logs = materialize(
        read_container_logs(
            sections,
            entry_lines_column(ERROR_LEVELS),
            stage_message,
            *signal_columns("succeeded"),
        )
    )
    first_errors = (
        parse_timestamped_entries(logs)
        .groupBy(*ATTEMPT_KEY)
        .agg(
            F.min(F.struct("logged_at", "container_no", "position", "message")).alias(
                "first_error"
            ),
            F.count_distinct("container_no").alias("containers_with_errors"),
        )
    )
    unsuccessful = select_driver_logs(logs, "succeeded", "stage_message").filter(
        "NOT succeeded"
    )
    return first_errors.join(unsuccessful, ATTEMPT_KEY).select(
        *ATTEMPT_KEY,
        "first_error.container_no",
        "first_error.logged_at",
        "first_error.message",
        "containers_with_errors",
        (
            F.col("first_error.container_no")
            == signals.blamed_container("stage_message")
        ).alias("is_blamed"),
    )


def last_good_run_diff(history: DataFrame, sections: DataFrame) -> DataFrame:
    """Return each failed attempt's warning and error templates that are absent from its job's last successful run."""
    logs = materialize(
        read_container_logs(
            sections, problem_lines_column(), *signal_columns("app_name")
        )
    )
    templates = materialize(templates_per_attempt(logs))
    baseline_runs = find_last_successful_runs(
        job_runs(history, select_driver_logs(logs, "app_name"))
    )
    baseline_key = [f"good_{name}" for name in ATTEMPT_KEY]
    baseline_templates = templates.withColumnsRenamed(
        dict(zip(ATTEMPT_KEY, baseline_key))
    ).drop("entries")
    new_templates = lookup(
        lookup(templates, baseline_runs, ATTEMPT_KEY),
        baseline_templates,
        [*baseline_key, "template"],
        "left_anti",
    )
    return new_templates.select(*ATTEMPT_KEY, "template", "entries", *baseline_key)


def find_last_successful_runs(runs: DataFrame) -> DataFrame:
    """For each failed attempt, return the key of its job's last successful run that ended strictly before it started."""
    events = runs.selectExpr(
        *JOB_KEY,
        *ATTEMPT_KEY,
        "status = 'succeeded' AS is_good",
        "if(status = 'succeeded', ended_at, started_at) AS moment",
    ).filter("moment IS NOT NULL")
    successful_run = F.when(F.col("is_good"), F.struct("moment", *ATTEMPT_KEY))
    matched = running(
        events,
        JOB_KEY,
        ["moment", "is_good", *ATTEMPT_KEY],
        maxima={"good": successful_run},
    )
    return matched.filter("NOT is_good AND good IS NOT NULL").selectExpr(
        *ATTEMPT_KEY, *[f"good.{name} AS good_{name}" for name in ATTEMPT_KEY]
    )
