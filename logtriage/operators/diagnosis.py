"""Diagnose attempt failures using only container logs.

Identifying the Spark driver's log, and the failed executor it references, requires a shuffle. To avoid shuffling log
text, each section is first reduced to the few *signals* it could provide as either a driver or an executor log. An
attempt's *evidence* is its driver's signals joined with the failed executor's stack trace.
"""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logtriage.distributed.checkpoints import materialize
from logtriage.formats import ERROR_MARKERS, STRICT, Conventions
from logtriage.functions import signals, traces
from logtriage.keys import ATTEMPT_KEY, ATTEMPT_SCHEMA, CONTAINER_KEY
from logtriage.operators import rules
from logtriage.operators.containers import (
    select_driver_logs,
    deduplicate_container_logs,
    summarize_sections,
)
from logtriage.operators.signals import signal_columns

VERDICT_COLUMNS = ["category", "exception", "stage", "source_line", "rule_no"]
VERDICT_SCHEMA = (
    "category int, exception string, stage int, source_line int, rule_no int"
)
DIAGNOSIS_COLUMNS = [*ATTEMPT_KEY, *VERDICT_COLUMNS]
DIAGNOSIS_SCHEMA = f"{ATTEMPT_SCHEMA}, {VERDICT_SCHEMA}"
TRACES_WITH_FRAMES = ["master", "executor"]


def extract_section_signals(
    sections: DataFrame, *extra_cols: Column, conventions: Conventions = STRICT
) -> DataFrame:
    """Reduce each section to the signals the rules may need, plus ``extra_cols``."""
    return summarize_sections(
        with_error_blocks(sections),
        *diagnostic_signal_columns(conventions),
        *extra_cols,
    )


def extract_container_signals(
    sections: DataFrame, *extra_cols: Column, conventions: Conventions = STRICT
) -> DataFrame:
    """Return one row of signals per container, materialized so the log text is scanned only once."""
    return materialize(
        deduplicate_container_logs(
            extract_section_signals(sections, *extra_cols, conventions=conventions)
        )
    )


def with_error_blocks(sections: DataFrame) -> DataFrame:
    """Add ``getter_block``, ``context_block``, ``master_block`` and ``executor_block``."""
    blocks = {
        f"{name}_block": traces.extract_error_block("log_text", marker)
        for name, marker in ERROR_MARKERS.items()
    }
    return sections.withColumns(blocks)


def diagnostic_signal_columns(conventions: Conventions) -> list[Column]:
    """Return the driver and executor signal expressions, evaluated on the output of ``with_error_blocks``."""
    return driver_signal_columns(conventions) + executor_signal_columns(conventions)


def driver_signal_columns(conventions: Conventions) -> list[Column]:
    """Return the driver signal expressions.

    When adding a signal, add its marker to ``formats.DRIVER_LOG_MARKERS``. Otherwise, stored logs that contain only
    that signal are skipped.
    """
    return [
        *signal_columns(conventions=conventions),
        signals.failed_stage("log_text").alias("failed_stage"),
        *[
            traces.error_type(f"{name}_block").alias(f"{name}_type")
            for name in ERROR_MARKERS
            if name != "executor"
        ],
        traces.extract_program_frames("master_block", conventions).alias(
            "master_frames"
        ),
    ]


def executor_signal_columns(conventions: Conventions) -> list[Column]:
    return [
        traces.error_type("executor_block").alias("executor_type"),
        traces.extract_program_frames("executor_block", conventions).alias(
            "executor_frames"
        ),
    ]


def gather_evidence(signals_df: DataFrame) -> DataFrame:
    """Return one row per attempt whose Spark driver did not report success, with each trace's user code line.

    Signals prefixed with ``executor_`` come from the failed executor's container; the rest come from the driver's.
    """
    executor_cols = [
        name for name in signals_df.columns if name.startswith("executor_")
    ]
    driver_cols = [
        name for name in signals_df.columns if name not in CONTAINER_KEY + executor_cols
    ]
    drivers = select_driver_logs(signals_df, *driver_cols).filter("NOT succeeded")
    return join_evidence(drivers, signals_df.select(*CONTAINER_KEY, *executor_cols))


def join_evidence(drivers: DataFrame, executors: DataFrame) -> DataFrame:
    """Build the evidence by joining driver signals (one row per attempt) to executor signals (one per container)."""
    return locate_user_code(
        with_executor_log(drivers.select("*", "failed_stage.*"), executors)
    )


def locate_user_code(evidence: DataFrame) -> DataFrame:
    """Replace each stack frame array with the line number and origin of its first user code frame."""
    for name in TRACES_WITH_FRAMES:
        frame = traces.find_user_frame(f"{name}_frames", "app_name")
        evidence = evidence.withColumns(
            {f"{name}_line": frame["code_line"], f"{name}_origin": frame["origin"]}
        )
    return evidence.drop("failed_stage", "master_frames", "executor_frames")


def with_executor_log(drivers: DataFrame, executors: DataFrame) -> DataFrame:
    """Add ``executor_no``, the failed container referenced in ``stage_message``, and left join its signals."""
    keyed_drivers = drivers.withColumn(
        "executor_no", signals.blamed_container("stage_message")
    )
    executor_traces = executors.filter("executor_type IS NOT NULL").withColumnRenamed(
        "container_no", "executor_no"
    )
    return keyed_drivers.join(executor_traces, [*ATTEMPT_KEY, "executor_no"], "left")


def classify_failures(evidence: DataFrame) -> DataFrame:
    """Apply the rules to the evidence and add the verdict columns, overwriting ``stage``."""
    # Explode so the rules are evaluated once per row, not once per column or filter that references the verdict.
    classified = evidence.select(
        "*", F.explode(F.array(rules.verdict())).alias("verdict")
    )
    return classified.drop("stage").select("*", "verdict.*").drop("verdict")


def diagnose_from_signals(signals_df: DataFrame) -> DataFrame:
    """Return one row per unsuccessful attempt, with both evidence and verdict columns."""
    return classify_failures(gather_evidence(signals_df))


def diagnose_section_clues(summaries: DataFrame) -> DataFrame:
    """Diagnose attempts from ``extract_section_signals`` output, such as rows persisted by earlier loads."""
    return diagnose_from_signals(
        materialize(deduplicate_container_logs(summaries))
    ).select(*DIAGNOSIS_COLUMNS)


def diagnose_attempts(
    sections: DataFrame, conventions: Conventions = STRICT
) -> DataFrame:
    """Return one diagnosis per attempt whose Spark driver did not report success."""
    return diagnose_section_clues(
        extract_section_signals(sections, conventions=conventions)
    )


def filter_by_rules(
    diagnoses: DataFrame, rule_group: Iterable[rules.Rule]
) -> DataFrame:
    return diagnoses.filter(F.col("rule_no").isin([rule.number for rule in rule_group]))
