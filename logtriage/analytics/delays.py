"""Reporting latency from log arrival times: when each failure was first reportable and when its verdict became final.

The report is not recomputed for every timestamp. A section is *current* as its container's log, or as its attempt's
Spark driver log, from its arrival until a better-ranked one supersedes it. A verdict can change only when the current
section of the driver or blamed executor changes, so only those change points are diagnosed, from signals parsed once.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from logtriage.distributed.bloom import might_match
from logtriage.distributed.checkpoints import materialize
from logtriage.distributed.joins import lookup
from logtriage.distributed.ordered import running
from logtriage.formats import FAILED_STATE
from logtriage.functions import signals
from logtriage.functions.times import epoch_micros, parse_rm_time
from logtriage.keys import APPLICATION_KEY, ATTEMPT_KEY, CONTAINER_KEY
from logtriage.operators.diagnosis import (
    classify_failures,
    locate_user_code,
    extract_section_signals,
)

_EXECUTOR_SIGNAL_COLUMNS = ["executor_type", "executor_frames"]


def report_delays(events: DataFrame, sections: DataFrame) -> DataFrame:
    """Compute reporting delays for each attempt in the final report. Both inputs must include ``arrived_at``.

    ``rm_ready_at`` is when the ResourceManager log first showed the attempt as failed, ``first_reported_at`` is when it
    first appeared in the report, and ``settled_at`` is when its reported verdict last changed. ``verdicts`` counts its
    distinct verdicts, and ``wait_ms`` is the time from the end of the attempt to ``settled_at``, rounded down.
    """
    failed_attempts = materialize(_get_failed_attempts_with_ready_time(events))
    candidate_sections = sections.filter(
        might_match(failed_attempts.select(*ATTEMPT_KEY))
    )
    intervals = lookup(
        _build_verdict_intervals(candidate_sections), failed_attempts, ATTEMPT_KEY
    )
    reported = materialize(intervals.filter("until IS NULL OR until > rm_ready_at"))
    final = reported.filter("until IS NULL AND verdict IS NOT NULL").selectExpr(
        *ATTEMPT_KEY, "verdict AS final"
    )
    delays = (
        lookup(reported, final, ATTEMPT_KEY)
        .groupBy(*ATTEMPT_KEY, "rm_ready_at", "ended_at")
        .agg(
            F.expr(
                "min(greatest(since, rm_ready_at)) FILTER (WHERE verdict IS NOT NULL) AS first_reported_at"
            ),
            F.expr(
                "max(until) FILTER (WHERE verdict IS DISTINCT FROM final) AS last_changed_at"
            ),
            F.count_distinct("verdict").alias("verdicts"),
        )
    )
    settled_at = F.coalesce("last_changed_at", "first_reported_at")
    wait_micros = epoch_micros(settled_at) - epoch_micros(F.col("ended_at"))
    wait_ms = F.call_function(
        "div", wait_micros - F.pmod(wait_micros, 1000), F.lit(1000)
    ).alias("wait_ms")
    return delays.select(
        *ATTEMPT_KEY,
        "rm_ready_at",
        "first_reported_at",
        settled_at.alias("settled_at"),
        "verdicts",
        wait_ms,
    )


def _get_failed_attempts_with_ready_time(events: DataFrame) -> DataFrame:
    """Return failed attempts with ``ended_at`` and ``rm_ready_at``, the arrival time of the last required event."""

    def first_arrival(condition: str) -> Column:
        return F.expr(f"min(arrived_at) FILTER (WHERE {condition})")

    def all_arrived_at(*times: Column) -> Column:
        return F.when(F.forall(F.array(*times), F.isnotnull), F.greatest(*times))

    by_state = all_arrived_at(
        first_arrival(f"final_state = '{FAILED_STATE}'"), first_arrival("kind = 'exit'")
    )
    by_exit_code = all_arrived_at(
        first_arrival("exit_code <> 0"), first_arrival("kind = 'end'")
    )
    failed_at = all_arrived_at(
        first_arrival("kind = 'start'"),
        first_arrival("kind = 'allocation'"),
        F.least(by_state, by_exit_code),
    )
    attempt_times = materialize(
        events.groupBy(*ATTEMPT_KEY).agg(
            failed_at.alias("failed_at"),
            first_arrival("kind = 'activation'").alias("owned_at"),
            F.min(F.when(F.col("kind") == "end", parse_rm_time("event_time"))).alias(
                "ended_at"
            ),
        )
    )
    activations = attempt_times.filter("attempt IS NULL").select(
        *APPLICATION_KEY, "owned_at"
    )
    failures = lookup(
        attempt_times.filter("failed_at IS NOT NULL").drop("owned_at"),
        activations,
        APPLICATION_KEY,
    )
    return failures.selectExpr(
        *ATTEMPT_KEY, "ended_at", "greatest(failed_at, owned_at) AS rm_ready_at"
    )


def _build_verdict_intervals(sections: DataFrame) -> DataFrame:
    """Return each attempt's ``verdict`` from ``since`` to ``until``. It is null while the driver log shows success."""
    summaries = extract_section_signals(sections, F.col("arrived_at"))
    copies = materialize(
        summaries.groupBy(*CONTAINER_KEY, "copy_rank").agg(
            F.expr("min_by(summary, summary.arrived_at) AS summary")
        )
    )
    drivers = _build_driver_log_history(copies)
    executors = _build_executor_log_history(copies)
    fill_window = Window.partitionBy(*ATTEMPT_KEY, "executor_no").orderBy("since")
    change_points = (
        drivers.join(executors, [*ATTEMPT_KEY, "executor_no", "since"], "full")
        .withColumns(
            {
                log: F.last(log, ignorenulls=True).over(fill_window)
                for log in ("driver", "executor")
            }
        )
        .filter("driver IS NOT NULL AND (driver.until IS NULL OR since < driver.until)")
    )
    signals_df = change_points.select(
        *ATTEMPT_KEY,
        "executor_no",
        "since",
        "executor",
        "driver.*",
        "driver.failed_stage.*",
    )
    classified = classify_failures(
        locate_user_code(
            signals_df.withColumns(
                {c: F.col("executor")[c] for c in _EXECUTOR_SIGNAL_COLUMNS}
            )
        )
    )
    verdict = F.expr(
        "if(succeeded, NULL, struct(category, exception, stage, source_line)) AS verdict"
    )
    return classified.select(*ATTEMPT_KEY, "since", _valid_until(ATTEMPT_KEY), verdict)


def _build_driver_log_history(copies: DataFrame) -> DataFrame:
    """Return the signals and blamed ``executor_no`` of each section that was ever the current driver log."""
    driver_signals = F.col("summary").dropFields(
        "arrived_at", "failed_stage.stage_message", *_EXECUTOR_SIGNAL_COLUMNS
    )
    history = _build_best_copy_history(
        copies,
        ATTEMPT_KEY,
        driver_signals.withField("executor_no", _blamed_container_no()),
    )
    driver = F.col("clues").dropFields("executor_no").withField("until", F.col("until"))
    return history.select(
        *ATTEMPT_KEY, "clues.executor_no", "since", driver.alias("driver")
    )


def _build_executor_log_history(copies: DataFrame) -> DataFrame:
    """Return the traces of each section that was ever a container's current log, for at least all blamed containers."""
    blamed = copies.select(
        *ATTEMPT_KEY, _blamed_container_no().alias("container_no")
    ).filter("container_no IS NOT NULL")
    traces = F.struct(*[f"summary.{name}" for name in _EXECUTOR_SIGNAL_COLUMNS])
    history = _build_best_copy_history(
        copies.filter(might_match(blamed)), CONTAINER_KEY, traces
    )
    return history.selectExpr(
        *ATTEMPT_KEY, "container_no AS executor_no", "since", "clues AS executor"
    )


def _blamed_container_no() -> Column:
    return signals.blamed_container("summary.failed_stage.stage_message")


def _build_best_copy_history(
    copies: DataFrame, group_cols: list[str], payload: Column
) -> DataFrame:
    """Return the ``payload`` of each copy that ever ranked best in its group, valid from ``since`` to ``until``."""
    rank = F.struct("container_no", "copy_rank")
    arrivals = copies.groupBy(
        *group_cols, F.col("summary.arrived_at").alias("since")
    ).agg(F.min(rank).alias("rank"), F.min_by(payload, rank).alias("clues"))
    negated_since = -epoch_micros(F.col("since"))
    best_copies = running(
        arrivals, group_cols, ["rank"], maxima={"earliest": negated_since}
    ).filter(negated_since == F.col("earliest"))
    return best_copies.select(*group_cols, "since", _valid_until(group_cols), "clues")


def _valid_until(group_cols: list[str]) -> Column:
    return (
        F.lead("since")
        .over(Window.partitionBy(*group_cols).orderBy("since"))
        .alias("until")
    )
