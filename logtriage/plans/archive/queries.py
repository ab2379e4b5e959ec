"""Queries backed by a ``LogArchive``, which each query first populates with a full load from the data directory.

The archive persists in ``output_dir``, so later queries can reuse it without rescanning the raw logs.
"""

from pyspark.sql import DataFrame, SparkSession

from logtriage.distributed.branches import run_in_parallel
from logtriage.distributed.checkpoints import new_work_dir
from logtriage.jobs.archive import LogArchive
from logtriage.keys import ATTEMPT_KEY, FIRST_APP_ID, LAST_APP_ID
from logtriage.operators.events import matching_lines
from logtriage.operators.report import report_table
from logtriage.operators.stored_logs import diagnose_stored, gather_stored_evidence
from logtriage.plans.containers.queries import ERROR_LINE
from logtriage.plans.inputs import Inputs
from logtriage.plans.resource_manager.queries import EXIT_OR_CALL_FAILURE_PATTERN
from logtriage.sources.text_index import TextIndex

_LINES_PER_BLOCK = 512


def archived_report(
    spark: SparkSession,
    data_dir: str,
    first_app: int = FIRST_APP_ID,
    last_app: int = LAST_APP_ID,
    output_dir: str | None = None,
) -> DataFrame:
    """Archive both log sources clustered by application, then report on a range, reading only the matching files."""
    inputs = Inputs(spark, data_dir)
    archive = _open_archive(spark, output_dir)
    run_in_parallel(
        spark,
        lambda: archive.store_events(inputs.lines),
        lambda: archive.store_sections(inputs.records),
    )
    return report_table(archive.report(first_app, last_app))


def events_in_range(
    spark: SparkSession,
    data_dir: str,
    first_app: int = FIRST_APP_ID,
    last_app: int = LAST_APP_ID,
    output_dir: str | None = None,
) -> DataFrame:
    """Archive all five event kinds clustered by application, then return the events in an application ID range."""
    return _build_event_archive(spark, data_dir, output_dir).events(first_app, last_app)


def archived_diagnoses(
    spark: SparkSession,
    data_dir: str,
    first_app: int = FIRST_APP_ID,
    last_app: int = LAST_APP_ID,
    output_dir: str | None = None,
) -> DataFrame:
    """Archive the container logs, then diagnose by parsing only unsuccessful driver and failed executor logs."""
    return diagnose_stored(
        _build_section_archive(spark, data_dir, output_dir).sections(
            first_app, last_app
        )
    )


def blamed_executor_traces(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """For each unsuccessful attempt that references a failed executor, return its error type and code line, if any."""
    evidence = gather_stored_evidence(
        _build_section_archive(spark, data_dir, output_dir).sections()
    ).filter("executor_no IS NOT NULL")
    return evidence.selectExpr(
        *ATTEMPT_KEY,
        "executor_no",
        "executor_type AS error_type",
        "executor_line AS code_line",
    )


def indexed_line_search(
    spark: SparkSession,
    data_dir: str,
    pattern: str = EXIT_OR_CALL_FAILURE_PATTERN,
    output_dir: str | None = None,
) -> DataFrame:
    """Update the n-gram index of ResourceManager log lines, then return the lines that fully match ``pattern``."""
    lines = Inputs(spark, data_dir).lines
    archive_dir = output_dir or new_work_dir(spark, "archive")
    index = TextIndex(spark, f"{archive_dir}/line_index", "value", _LINES_PER_BLOCK)
    index.update(lines)
    return matching_lines(lines, pattern, index).select(
        "line_id", "log_file", "line_text"
    )


def indexed_log_search(
    spark: SparkSession,
    data_dir: str,
    pattern: str = ERROR_LINE,
    output_dir: str | None = None,
) -> DataFrame:
    """Archive and index the container logs, then return the first line in each that fully matches ``pattern``."""
    archive = _build_section_archive(spark, data_dir, output_dir)
    archive.update_index()
    return archive.search(pattern).withColumnRenamed("line", "error_line")


def bucketed_failed_attempts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Archive the events bucketed by attempt, then compute the failed attempts with a bucketed join."""
    return report_table(
        _build_event_archive(spark, data_dir, output_dir).failed_attempts()
    )


def _build_event_archive(
    spark: SparkSession, data_dir: str, output_dir: str | None
) -> LogArchive:
    archive = _open_archive(spark, output_dir)
    archive.store_events(Inputs(spark, data_dir).lines)
    return archive


def _build_section_archive(
    spark: SparkSession, data_dir: str, output_dir: str | None
) -> LogArchive:
    archive = _open_archive(spark, output_dir)
    archive.store_sections(Inputs(spark, data_dir).records)
    return archive


def _open_archive(spark: SparkSession, output_dir: str | None) -> LogArchive:
    return LogArchive(spark, output_dir or new_work_dir(spark, "archive"))
