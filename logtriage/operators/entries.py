"""Parse container logs into DataFrames of log entries."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logtriage.formats import ALL_LEVELS, PROBLEM_LEVELS
from logtriage.functions import entries
from logtriage.keys import ATTEMPT_KEY, CONTAINER_KEY
from logtriage.operators.containers import read_container_logs


def log_entries(sections: DataFrame) -> DataFrame:
    """Return one row per container log entry. ``details`` holds continuation lines, such as a stack trace."""
    first_line = F.col("lines")[0]
    return (
        read_container_logs(sections, "log_text")
        .select(
            *CONTAINER_KEY,
            F.posexplode(entries.split_entries("log_text")).alias("entry_no", "entry"),
        )
        .filter("entry_no > 0")
        .withColumn("lines", F.split("entry", "\n", 2))
        .select(
            *CONTAINER_KEY,
            "entry_no",
            entries.logged_at(first_line).alias("logged_at"),
            entries.log_level(first_line).alias("log_level"),
            entries.logger(first_line).alias("logger"),
            entries.message(first_line).alias("message"),
            F.get("lines", 1).alias("details"),
        )
    )


def entry_lines_column(levels: Sequence[str] = ALL_LEVELS) -> Column:
    """Return the ``entry_lines`` column required by the operators below."""
    return entries.entry_lines("log_text", levels).alias("entry_lines")


def problem_lines_column() -> Column:
    """Return the ``entry_lines`` column filtered to warnings and errors."""
    return entry_lines_column(PROBLEM_LEVELS)


def parse_timestamped_entries(logs: DataFrame) -> DataFrame:
    """Explode ``entry_lines`` into rows with ``position`` and ``message``, dropping those without a valid timestamp."""
    line = F.col("line")
    return (
        logs.select(
            *CONTAINER_KEY, F.posexplode("entry_lines").alias("position", "line")
        )
        .withColumns(
            {"logged_at": entries.logged_at(line), "message": entries.message(line)}
        )
        .drop("line")
        .filter("logged_at IS NOT NULL")
    )


def templates_per_attempt(logs: DataFrame) -> DataFrame:
    """Count ``entry_lines`` by attempt and message ``template``, across all of the attempt's containers."""
    lines = logs.select(*ATTEMPT_KEY, F.explode("entry_lines").alias("line"))
    return lines.groupBy(
        *ATTEMPT_KEY, entries.template(F.col("line")).alias("template")
    ).agg(F.count("*").alias("entries"))
