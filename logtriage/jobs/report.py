"""End-to-end job that reads raw logs and writes the failure report for an application range."""

import re

from pyspark.sql import DataFrame, SparkSession

from logtriage.distributed.bloom import might_match
from logtriage.distributed.checkpoints import materialize
from logtriage.formats import STRICT, Conventions
from logtriage.jobs.archive import LogArchive
from logtriage.keys import FIRST_APP_ID, LAST_APP_ID
from logtriage.operators.chunked_logs import diagnose_chunks
from logtriage.operators.events import filter_by_app_range, rm_events
from logtriage.operators.report import (
    explain_failures,
    failure_report,
    report_blocks,
    report_table,
)
from logtriage.sources.chunks import read_container_chunks
from logtriage.sources.sinks import write_report, write_table
from logtriage.sources.text_logs import read_container_records, read_rm_log


def parse_application_number(bound: int | str) -> int:
    """Parse an application range bound given as an integer or a decimal string."""
    if not isinstance(bound, int | str) or not re.fullmatch(r"[-+]?[0-9]+", str(bound)):
        raise ValueError(f"An application number must be an integer, not {bound!r}.")
    return int(bound)


def write_text_report(
    spark: SparkSession,
    rm_log_path: str,
    container_log_path: str,
    first_app: int | str,
    last_app: int | str,
    output_dir: str,
    conventions: Conventions = STRICT,
    chunk_bytes: int | None = None,
) -> DataFrame:
    """Write a text report of the range's failed attempts to ``<output_dir>/report`` and return the numbered blocks.

    If ``chunk_bytes`` is set, container logs are read in chunks of that size. This is slower but supports logs of any
    size.
    """
    first_app = parse_application_number(first_app)
    last_app = parse_application_number(last_app)
    lines = read_rm_log(spark, rm_log_path)
    if chunk_bytes is None:
        records = read_container_records(spark, container_log_path)
        report = failure_report(lines, records, first_app, last_app, conventions)
    else:
        chunks = filter_by_app_range(
            read_container_chunks(spark, container_log_path, chunk_bytes),
            first_app,
            last_app,
        )
        report = explain_failures(
            filter_by_app_range(rm_events(lines), first_app, last_app),
            lambda candidates: diagnose_chunks(
                chunks.filter(might_match(candidates)), conventions
            ),
        )
    return _write_report_blocks(report, output_dir)


def write_archived_report(
    spark: SparkSession,
    archive_dir: str,
    first_app: int | str,
    last_app: int | str,
    output_dir: str,
    conventions: Conventions = STRICT,
) -> DataFrame:
    """Write the text report from a ``LogArchive``, reading only the files that cover the application range."""
    first_app = parse_application_number(first_app)
    last_app = parse_application_number(last_app)
    return _write_report_blocks(
        LogArchive(spark, archive_dir).report(first_app, last_app, conventions),
        output_dir,
    )


def write_report_table(
    lines: DataFrame,
    records: DataFrame,
    output_dir: str,
    first_app: int | str = FIRST_APP_ID,
    last_app: int | str = LAST_APP_ID,
    conventions: Conventions = STRICT,
) -> DataFrame:
    """Write the report for an application range to the ``<output_dir>/failure_report`` table and return its rows."""
    report = failure_report(
        lines,
        records,
        parse_application_number(first_app),
        parse_application_number(last_app),
        conventions,
    )
    return write_table(report_table(report), output_dir, "failure_report")


def _write_report_blocks(report: DataFrame, output_dir: str) -> DataFrame:
    """Write and return the report blocks, materializing them so they are numbered and rendered only once."""
    blocks = materialize(report_blocks(report))
    write_report(blocks, output_dir)
    return blocks
