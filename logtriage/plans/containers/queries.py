"""Queries that parse, deduplicate, bundle and search container logs and split them into entries."""

from pyspark.sql import DataFrame, SparkSession

from logtriage.analytics import executors, messages, search
from logtriage.distributed.checkpoints import new_work_dir
from logtriage.formats import LOG_TIME
from logtriage.jobs import ingest
from logtriage.jobs.retention import StoredLogs
from logtriage.operators import bundles, containers, signals
from logtriage.plans.inputs import Inputs

ERROR_LINE = f"{LOG_TIME} ERROR .+"


def nonempty_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the container log records with non-empty text."""
    return containers.nonempty_records(Inputs(spark, data_dir).records)


def container_log_ingest(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Ingest records keyed by container, quarantining those without a valid header."""
    output_dir = output_dir or new_work_dir(spark, "ingest")
    return ingest.ingest_container_logs(
        Inputs(spark, data_dir).records, output_dir, keep=["record_id"]
    ).sections


def log_retention_job(
    spark: SparkSession,
    data_dir: str,
    cutoff: str = "2025-03-24 00:00:00",
    output_dir: str | None = None,
) -> DataFrame:
    """Store the container logs, apply the retention policy and return each log's retention status.

    Logs older than the cutoff are deleted unless a diagnosis depends on them.
    """
    log_store = StoredLogs(spark, output_dir or new_work_dir(spark, "retention"))
    log_store.apply_load(1, Inputs(spark, data_dir).records)
    return log_store.expire(cutoff)


def log_dump_sections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split aggregated log files into one keyed row per container section."""
    records = containers.split_dumps_into_records(
        Inputs(spark, data_dir).dumps, keep=["dump_id"]
    )
    return containers.parse_container_sections(records, keep=["dump_id"])


def container_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate container logs, keeping the most complete copy of each, and flag the Spark drivers."""
    return containers.container_logs(Inputs(spark, data_dir).sections)


def driver_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the Spark driver log for each attempt."""
    return containers.read_driver_logs(Inputs(spark, data_dir).sections, "log_text")


def unsuccessful_drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the Spark driver logs that do not report success."""
    return signals.unsuccessful_drivers(Inputs(spark, data_dir).sections)


def attempt_log_bundles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Concatenate each attempt's logs into one bundle, Spark driver first, for support tickets or archiving."""
    return bundles.logs_per_attempt(Inputs(spark, data_dir).sections)


def attempt_log_parts(
    spark: SparkSession, data_dir: str, part_bytes: int = bundles.PART_BYTES
) -> DataFrame:
    """Split log bundles into size-limited parts, for attempts whose logs are too large for one row."""
    return bundles.bundle_parts(Inputs(spark, data_dir).sections, part_bytes)


def first_error_lines(
    spark: SparkSession, data_dir: str, pattern: str = ERROR_LINE
) -> DataFrame:
    """Return the first line in each log that fully matches the regex, with the three preceding lines."""
    matches = search.find_first_matching_lines(
        Inputs(spark, data_dir).sections, pattern
    )
    return matches.withColumnRenamed("line", "error_line")


def known_issue_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the logs and attempts that match each phrase in the known issues table."""
    inputs = Inputs(spark, data_dir)
    return search.known_issue_matches(inputs.sections, inputs.table("known_issues"))


def log_entries(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write container logs to a searchable table of entries, grouping each stack trace with its preceding log line."""
    return ingest.ingest_log_entries(
        Inputs(spark, data_dir).records, output_dir or new_work_dir(spark, "entries")
    )


def message_templates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize log messages into templates and measure each template's association with failure."""
    return messages.message_templates(Inputs(spark, data_dir).sections)


def memory_limit_kills(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the programs with containers killed for exceeding their memory limit, and their actual memory usage."""
    return executors.memory_limit_kills(Inputs(spark, data_dir).sections)


def lost_tasks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize lost tasks per stage to distinguish a single bad partition from failures across partitions."""
    return executors.lost_tasks(Inputs(spark, data_dir).sections)
