"""Parse ResourceManager log lines into typed events.

``lines`` is any DataFrame with one log line per row in its ``value`` column. Lines that match no format are skipped,
and duplicate lines produce duplicate events.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logtriage import formats
from logtriage.functions.forms import (
    LineForm,
    extract,
    extract_by_patterns,
    anchor_pattern,
    strip_carriage_returns,
)
from logtriage.keys import APPLICATION_KEY, ATTEMPT_KEY, CONTAINER_KEY
from logtriage.sources.text_index import TextIndex

REPORT_FORMATS = {
    "start": formats.START,
    "activation": formats.ACTIVATION,
    "allocation": formats.ALLOCATION,
    "end": formats.END,
    "exit": formats.EXIT,
}

EVENT_SCHEMA = (
    "kind string, cluster_ts bigint, app_id int, attempt int, event_time string, user_name string, "
    "container_no int, host string, epoch int, final_state string, exit_code int"
)
EVENT_COLUMNS = [column.split()[0] for column in EVENT_SCHEMA.split(", ")]


def get_report_formats(*kinds: str) -> dict[str, LineForm]:
    """Return the report's line formats for the given event kinds, so a job can skip parsing the rest."""
    return {kind: REPORT_FORMATS[kind] for kind in kinds}


def rm_events(
    lines: DataFrame,
    line_formats: Mapping[str, LineForm] = REPORT_FORMATS,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Parse all event kinds in a single pass. ``attempt`` is null for activations, which apply to every attempt."""
    return extract_by_patterns(lines, _line(), line_formats, keep)


def parse_lines_with_format(
    lines: DataFrame, line_format: LineForm, keep: Sequence[str] = ()
) -> DataFrame:
    """Extract fields from the lines that match ``line_format``."""
    return extract(lines, _line(), line_format, keep)


def filter_by_kind(events: DataFrame, kind: str) -> DataFrame:
    return events.filter(F.col("kind") == kind)


def attempt_starts(lines: DataFrame) -> DataFrame:
    return parse_lines_with_format(lines, formats.START).selectExpr(
        *ATTEMPT_KEY, "event_time AS start_time"
    )


def app_activations(lines: DataFrame) -> DataFrame:
    return parse_lines_with_format(lines, formats.ACTIVATION).select(
        *APPLICATION_KEY, "user_name"
    )


def container_allocations(lines: DataFrame) -> DataFrame:
    return parse_lines_with_format(lines, formats.ALLOCATION).select(
        *CONTAINER_KEY, "host", "epoch"
    )


def attempt_ends(lines: DataFrame) -> DataFrame:
    return parse_lines_with_format(lines, formats.END).selectExpr(
        *ATTEMPT_KEY, "event_time AS end_time", "final_state"
    )


def attempt_exit_codes(lines: DataFrame) -> DataFrame:
    return parse_lines_with_format(lines, formats.EXIT).select(
        *ATTEMPT_KEY, "exit_code"
    )


def matching_lines(
    lines: DataFrame, pattern: str, index: TextIndex | None = None
) -> DataFrame:
    """Return the rows whose line fully matches ``pattern``, adding the line as ``line_text``.

    For stored lines, pass their ``index`` to scan only the candidate rows.
    """
    candidates = (
        lines if index is None else index.candidates(lines, pattern)
    ).withColumn("line_text", _line())
    return candidates.filter(F.col("line_text").rlike(anchor_pattern(pattern)))


def filter_by_app_range(df: DataFrame, first_app: int, last_app: int) -> DataFrame:
    """Return the rows whose ``app_id`` is between ``first_app`` and ``last_app``, inclusive.

    Raw logs still require a full scan. ``jobs.archive.LogArchive`` prunes files outside the range.
    """
    return df.filter(F.col("app_id").between(first_app, last_app))


def _line() -> Column:
    return strip_carriage_returns(F.col("value"))
