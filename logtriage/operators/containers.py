"""Parse aggregated container logs and deduplicate them to one log per container.

A *record* is a row whose ``value`` holds one container's part of an aggregated log file. A *section* is a record
with a valid header, keyed by its container. A container may have several sections, such as its standard output or
an earlier upload; its *log* is the most complete one. The lowest-numbered container of an attempt is the Spark driver.

Log text accounts for nearly all of the data, so these operators take the columns to derive from a log, compute them
during the scan and shuffle only the results.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logtriage.formats import SECTION_HEADER
from logtriage.functions.forms import extract, strip_carriage_returns
from logtriage.functions.sections import (
    header_line,
    parse_node_host,
    section_text,
    split_sections,
    timed_lines,
)
from logtriage.keys import ATTEMPT_KEY, CONTAINER_KEY


def split_dumps_into_records(dumps: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Split aggregated log files, one per row in ``content``, into records."""
    return dumps.select(*keep, F.explode(split_sections("content")).alias("value"))


def nonempty_records(records: DataFrame) -> DataFrame:
    return records.filter(F.col("value") != "")


def parse_container_sections(records: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Keep records that start with a container header and parse their key, ``host`` and cleaned ``log_text``."""
    return _as_sections(
        extract(records, header_line("value"), SECTION_HEADER, [*keep, "value"]), keep
    )


def parse_sections_with_rejects(
    records: DataFrame, keep: Sequence[str] = ()
) -> DataFrame:
    """Parse non-empty records into sections. A record with an invalid header keeps only its raw text, in ``rejected``."""
    parsed_records = (
        nonempty_records(records)
        .withColumn("_line", header_line("value"))
        .select(*keep, "value", F.inline_outer(SECTION_HEADER.all_in("_line")))
        .withColumns(
            {
                "rejected": F.expr("if(node IS NULL, value, NULL)"),
                "value": F.expr("if(node IS NULL, NULL, value)"),
            }
        )
    )
    return _as_sections(parsed_records, [*keep, "rejected"])


def copy_rank() -> Column:
    """Return a sort key that ranks a container's most complete section first.

    The most complete section has the most timestamped lines. The digest breaks ties independently of row order.
    """
    return F.struct(
        (-timed_lines("log_text")).alias("minus_timed_lines"),
        F.unhex(F.md5("log_text")).alias("digest"),
    )


def summarize_sections(sections: DataFrame, *columns: Column | str) -> DataFrame:
    """Reduce each section to a ``summary`` struct of ``columns`` and its ``copy_rank``."""
    return sections.select(
        *CONTAINER_KEY,
        copy_rank().alias("copy_rank"),
        F.struct(*columns).alias("summary"),
    )


def deduplicate_container_logs(
    summaries: DataFrame, key_columns: Sequence[str] = CONTAINER_KEY
) -> DataFrame:
    """Return the summary columns of the most complete section per container, or per finer-grained ``key_columns``."""
    deduplicated = summaries.groupBy(*key_columns).agg(
        F.min_by("summary", "copy_rank").alias("summary")
    )
    return deduplicated.select(*CONTAINER_KEY, "summary.*")


def read_container_logs(sections: DataFrame, *columns: Column | str) -> DataFrame:
    """Return one row per container, with ``columns`` computed from its log."""
    return deduplicate_container_logs(summarize_sections(sections, *columns))


def read_driver_logs(sections: DataFrame, *columns: Column | str) -> DataFrame:
    """Return one row per attempt, with ``driver_no`` and ``columns`` computed from its Spark driver's log."""
    return _aggregate_drivers(
        summarize_sections(sections, *columns),
        F.col("summary"),
        F.struct("container_no", "copy_rank"),
    )


def select_driver_logs(logs: DataFrame, *column_names: str) -> DataFrame:
    """Return each attempt's ``driver_no`` and the given driver columns. ``logs`` must have one row per container."""
    return _aggregate_drivers(logs, F.struct(*column_names), F.col("container_no"))


def container_logs(sections: DataFrame) -> DataFrame:
    """Return each container's full log, with its ``copies`` count and an ``is_driver`` flag.

    Drivers are joined on the full container key, so the text is shuffled once and never partitioned by attempt.
    """
    # Neither filter drops a row. They make the shuffle identical on both sides of the join, so Spark reuses the
    # exchange instead of scanning the records again.
    logs = (
        summarize_sections(sections, "log_text")
        .filter(" AND ".join(f"{name} IS NOT NULL" for name in ATTEMPT_KEY))
        .groupBy(*CONTAINER_KEY)
        .agg(
            F.count("*").alias("copies"),
            F.min(F.struct("copy_rank.*", "summary.*")).alias("fullest"),
        )
    )
    drivers = (
        logs.filter("copies > 0 AND fullest IS NOT NULL")
        .groupBy(*ATTEMPT_KEY)
        .agg(F.min("container_no").alias("container_no"), F.lit(True).alias("lowest"))
    )
    return logs.join(drivers, CONTAINER_KEY, "left").selectExpr(
        *CONTAINER_KEY,
        "lowest IS NOT NULL AS is_driver",
        "copies",
        "-fullest.minus_timed_lines AS timed_lines",
        "fullest.log_text",
    )


def _as_sections(parsed_records: DataFrame, keep: Sequence[str]) -> DataFrame:
    return parsed_records.withColumn(
        "value", strip_carriage_returns(F.col("value"))
    ).select(
        *keep,
        *CONTAINER_KEY,
        parse_node_host("node").alias("host"),
        section_text("value").alias("log_text"),
    )


def _aggregate_drivers(df: DataFrame, summary: Column, sort_key: Column) -> DataFrame:
    return (
        df.groupBy(*ATTEMPT_KEY)
        .agg(
            F.min("container_no").alias("driver_no"),
            F.min_by(summary, sort_key).alias("summary"),
        )
        .select(*ATTEMPT_KEY, "driver_no", "summary.*")
    )
