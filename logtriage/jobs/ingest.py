"""Ingest raw logs into typed tables for downstream queries. Each job returns the rows it wrote."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from logtriage.analytics.reach import build_daily_sketches
from logtriage.jobs.archive import LogArchive
from logtriage.operators.containers import parse_container_sections
from logtriage.operators.entries import log_entries
from logtriage.operators.stored_logs import METADATA_COLUMNS
from logtriage.sources.sinks import write_table
from logtriage.sources.text_logs import read_rm_log


class IngestedLogs(NamedTuple):
    sections: DataFrame
    quarantine: DataFrame


def ingest_rm_events(
    spark: SparkSession, rm_log_path: str, output_dir: str, load_no: int = 0
) -> DataFrame:
    """Parse plain and gzip ResourceManager log files into the ``LogArchive`` in ``output_dir``."""
    return LogArchive(spark, output_dir).store_events(
        read_rm_log(spark, rm_log_path), load_no
    )


def ingest_container_logs(
    records: DataFrame, output_dir: str, keep: Sequence[str] = (), load_no: int = 0
) -> IngestedLogs:
    """Write keyed sections to the ``LogArchive`` and quarantine non-empty records without a valid header.

    Quarantined records go to the ``role=rejected`` partition of the same table, so the input is read once and a rerun
    overwrites both outputs together.
    """
    stored_records = LogArchive(records.sparkSession, output_dir).store_sections(
        records, load_no, keep
    )
    return IngestedLogs(
        sections=stored_records.filter("role <> 'rejected'").drop(
            "rejected", *METADATA_COLUMNS
        ),
        quarantine=stored_records.filter("role = 'rejected'").selectExpr(
            *keep, "rejected AS value"
        ),
    )


def ingest_log_entries(records: DataFrame, output_dir: str) -> DataFrame:
    """Write all entries to ``log_entries``, partitioned by level so error queries benefit from partition pruning."""
    return write_table(
        log_entries(parse_container_sections(records)),
        output_dir,
        "log_entries",
        partition_by=["log_level"],
    )


def ingest_exception_sketches(records: DataFrame, output_dir: str) -> DataFrame:
    """Write one sketch of affected applications per exception and arrival date to ``exception_sketches``."""
    return write_table(
        build_daily_sketches(parse_container_sections(records, ["arrived_at"])),
        output_dir,
        "exception_sketches",
    )
