"""Queries for the failure report in each output format, its coverage gaps and per-failure drill-downs."""

from collections.abc import Sequence
from functools import reduce
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logtriage.analytics import delays, quality, stories
from logtriage.distributed.checkpoints import new_work_dir
from logtriage.jobs.incremental import StoredReport, filter_by_arrival_time
from logtriage.jobs.report import write_report_table
from logtriage.keys import FIRST_APP_ID, LAST_APP_ID
from logtriage.operators import report
from logtriage.operators.containers import parse_container_sections
from logtriage.operators.events import rm_events
from logtriage.plans.inputs import ClusterInputs, Inputs
from logtriage.sources.sinks import write_report
from logtriage.sources.text_logs import read_report

LOAD_BOUNDARIES = ("2025-03-12 00:00:00", "2025-03-20 15:00:00")


def failure_report(
    spark: SparkSession,
    data_dir: str,
    first_app: int = FIRST_APP_ID,
    last_app: int = LAST_APP_ID,
    output_dir: str | None = None,
) -> DataFrame:
    """Write the report table with each failed attempt's user, start and end times, containers and diagnosis."""
    inputs = Inputs(spark, data_dir)
    output_dir = output_dir or new_work_dir(spark, "report")
    return write_report_table(
        inputs.lines, inputs.records, output_dir, first_app, last_app
    )


def report_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the report rows without writing them."""
    return report.report_table(_build_failure_report(spark, data_dir))


def get_sorted_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the report rows sorted by application, then attempt."""
    return report.sorted_report(report_rows(spark, data_dir))


def report_blocks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format the report rows as numbered text blocks."""
    return report.report_blocks(_build_failure_report(spark, data_dir))


def write_and_read_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the report as text files and read its blocks back."""
    output_dir = output_dir or new_work_dir(spark, "report")
    return read_report(spark, write_report(report_blocks(spark, data_dir), output_dir))


def failure_reports_by_request(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the report for every requested application range in a single pass over the logs."""
    return report.reports_by_request(
        _build_failure_report(spark, data_dir),
        Inputs(spark, data_dir).table("report_requests"),
    )


def build_incremental_failure_report(
    spark: SparkSession,
    data_dir: str,
    boundaries: Sequence[str] = LOAD_BOUNDARIES,
    output_dir: str | None = None,
) -> DataFrame:
    """Apply incremental loads split at the given arrival times and return the report snapshot after each load."""
    inputs = Inputs(spark, data_dir)
    store = StoredReport(spark, output_dir or new_work_dir(spark, "report"))
    for load_no, period in enumerate(pairwise([None, *boundaries, None]), start=1):
        store.apply_load(
            load_no,
            filter_by_arrival_time(inputs.lines, *period),
            filter_by_arrival_time(inputs.records, *period),
        )
    snapshots = [
        store.read(load_no).select(F.lit(load_no).alias("load_no"), "*")
        for load_no in store.finished_loads()
    ]
    return reduce(DataFrame.union, snapshots)


def report_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the attempts that show signs of failure but are missing from the report, with the reason."""
    inputs = Inputs(spark, data_dir)
    return quality.report_gaps(inputs.events, inputs.sections)


def report_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return when each failure first became reportable and when its diagnosis stopped changing.

    Use this to decide how long to wait for late-arriving logs.
    """
    inputs = Inputs(spark, data_dir)
    keep_cols = ["arrived_at"]
    return delays.report_delays(
        rm_events(inputs.lines, keep=keep_cols),
        parse_container_sections(inputs.records, keep_cols),
    )


def attempt_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge each failed attempt's ResourceManager events and container warnings and errors into one timeline."""
    inputs = ClusterInputs(spark, data_dir)
    return stories.attempt_timeline(inputs.history, inputs.placements, inputs.sections)


def first_failing_container(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the first container to log an error in each unsuccessful attempt and flag whether it was blamed."""
    return stories.first_failing_container(Inputs(spark, data_dir).sections)


def last_good_run_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each failed attempt's warnings and errors that are new since the same job's last successful run."""
    inputs = Inputs(spark, data_dir)
    return stories.last_good_run_diff(inputs.history, inputs.sections)


def _build_failure_report(spark: SparkSession, data_dir: str) -> DataFrame:
    inputs = Inputs(spark, data_dir)
    return report.failure_report(inputs.lines, inputs.records)
