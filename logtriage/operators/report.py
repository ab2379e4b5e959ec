"""Report the attempts that failed according to both ResourceManager and container logs, as a table or as text.

An *aggregated* report represents duplicate rows as a single row with a ``copies`` count.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logtriage.distributed.bloom import might_match
from logtriage.distributed.branches import run_in_parallel
from logtriage.distributed.checkpoints import materialize
from logtriage.distributed.copies import expand_duplicates, explode_with_copy_no
from logtriage.distributed.joins import range_join
from logtriage.distributed.ordered import running
from logtriage.formats import STRICT, Conventions
from logtriage.functions import ids
from logtriage.keys import ATTEMPT_KEY, ATTEMPT_SCHEMA, FIRST_APP_ID, LAST_APP_ID
from logtriage.operators.attempts import (
    containers_as_text,
    failed_attempts,
    candidate_failed_attempts,
    count_events,
)
from logtriage.operators.containers import parse_container_sections
from logtriage.operators.diagnosis import (
    DIAGNOSIS_COLUMNS,
    VERDICT_SCHEMA,
    diagnose_attempts,
)
from logtriage.operators.events import filter_by_app_range, rm_events

REPORT_SCHEMA = f"{ATTEMPT_SCHEMA}, user_name string, start_time string, end_time string, containers string, {VERDICT_SCHEMA}"

_ATTEMPTS_PER_SALT = 64

# Text template for one report entry.
BLOCK_LAYOUT = """\
AppAttempt : %s
User : %s
StartTime : %s
EndTime : %s
Containers : %s
ErrorCategory : %d
Exception : %s
Stage : %d
SourceCodeLine : %d


"""


def with_diagnoses(attempts: DataFrame, diagnoses: DataFrame) -> DataFrame:
    """Join diagnoses to attempts, dropping attempts without container logs or whose Spark driver reported success."""
    return attempts.join(diagnoses.select(*DIAGNOSIS_COLUMNS), ATTEMPT_KEY)


def failure_report(
    lines: DataFrame,
    records: DataFrame,
    first_app: int = FIRST_APP_ID,
    last_app: int = LAST_APP_ID,
    conventions: Conventions = STRICT,
) -> DataFrame:
    """Build the aggregated report for an application range, as input to ``report_table`` or ``report_blocks``.

    Each log is scanned once, and the range filter is applied before any shuffle. A Bloom filter of the attempts that
    the ResourceManager reports as failed drops nearly all other sections as soon as their header is parsed.
    """
    sections = filter_by_app_range(
        parse_container_sections(records), first_app, last_app
    )
    return explain_failures(
        filter_by_app_range(rm_events(lines), first_app, last_app),
        lambda attempt_keys: diagnose_attempts(
            sections.filter(might_match(attempt_keys)), conventions
        ),
    )


def explain_failures(
    events: DataFrame, diagnose: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Build the aggregated report. ``diagnose`` takes attempt keys and must return diagnoses for at least those."""
    event_counts = count_events(events)
    attempts, diagnoses = run_in_parallel(
        events.sparkSession,
        lambda: materialize(failed_attempts(event_counts)),
        lambda: diagnose(candidate_failed_attempts(event_counts)),
    )
    return with_diagnoses(attempts, diagnoses)


def report_table(report: DataFrame) -> DataFrame:
    """Flatten aggregated report or attempt rows by formatting containers as text and expanding duplicates."""
    return expand_duplicates(containers_as_text(report))


def reports_by_request(report: DataFrame, requests: DataFrame) -> DataFrame:
    """Return the flattened rows of an aggregated report between each request's ``range_start`` and ``range_end``.

    The join key is salted by attempt number to avoid skew when an application has many attempts and many requests.
    """
    salted_report = materialize(
        containers_as_text(report).withColumn(
            "piece", F.expr(f"attempt DIV {_ATTEMPTS_PER_SALT}")
        )
    )
    ranges = requests.select("request_id", "range_start", "range_end")
    matched_keys = range_join(
        ranges, "range_start", "range_end", salted_report, "app_id", "piece"
    )
    return expand_duplicates(
        matched_keys.join(salted_report, ["app_id", "piece"]).select(
            "request_id", *report.columns
        )
    )


def sorted_report(table: DataFrame) -> DataFrame:
    """Order by application, then attempt."""
    return table.orderBy(*ATTEMPT_KEY)


def render_report(report: DataFrame) -> DataFrame:
    """Add ``block_text``, the formatted report entry for each row."""
    container_lines = F.transform(
        "containers",
        lambda c: F.format_string(
            "%s -> %s\n", ids.container_id(c["container_no"], c["epoch"]), c["host"]
        ),
    )
    attempt_fields = [
        ids.attempt_id(),
        "user_name",
        "start_time",
        "end_time",
        F.array_join(container_lines, ", "),
    ]
    block = F.format_string(
        BLOCK_LAYOUT, *attempt_fields, "category", "exception", "stage", "source_line"
    )
    return report.withColumn("block_text", block)


def report_blocks(report: DataFrame) -> DataFrame:
    """Render an aggregated report as text blocks, with a 1-based ``block_no`` ordered by attempt, then text.

    Blocks for the same attempt differ only in user, start time and end time. Sorting by those fields is equivalent to
    sorting by text, so rendering is deferred until after the last shuffle.
    """
    keyed = report.withColumn("user_line", F.concat("user_name", F.lit("\n")))
    sort_cols = [*ATTEMPT_KEY, "user_line", "start_time", "end_time"]
    running_totals = running(
        keyed, [], sort_cols, sums={"last_block_no": F.col("copies")}
    )
    exploded = explode_with_copy_no(
        running_totals.withColumn("blocks_before", F.expr("last_block_no - copies")),
        ["blocks_before"],
    )
    return render_report(exploded).selectExpr(
        "blocks_before + copy_no + 1 AS block_no", *ATTEMPT_KEY, "block_text"
    )
