"""Data quality checks for malformed lines, missing logs and failed attempts omitted from the report."""

from functools import reduce
from operator import or_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logtriage.distributed.checkpoints import materialize
from logtriage.distributed.joins import lookup
from logtriage.functions.forms import strip_carriage_returns
from logtriage.functions.times import MINUTE_MS, millis_to_interval, parse_rm_time
from logtriage.keys import APPLICATION_KEY, ATTEMPT_KEY, CONTAINER_KEY
from logtriage.operators.events import REPORT_FORMATS, filter_by_kind
from logtriage.operators.history import attempt_progress
from logtriage.operators.signals import driver_signals

# Reasons an attempt can be omitted from the report, in output order.
_GAP_REASONS = {
    "no_start": "has_start IS NOT TRUE",
    "no_allocation": "has_allocation IS NOT TRUE",
    "no_end": "has_end IS NOT TRUE",
    "no_exit": "has_exit IS NOT TRUE",
    "no_user": "user_name IS NULL",
    "no_logs": "succeeded IS NULL",
    "driver_succeeded": "succeeded",
    "rm_succeeded": "has_end AND has_exit AND NOT has_failure",
}


def report_gaps(events: DataFrame, sections: DataFrame) -> DataFrame:
    """Return the attempts that either log shows as failed but the report omits, with all applicable ``reasons``.

    An attempt is in the report if and only if no reason applies, so there is no need to build the report itself.
    """
    progress = materialize(attempt_progress(events))
    owners = progress.filter("attempt IS NULL").select(*APPLICATION_KEY, "user_name")
    candidates = (
        progress.filter("attempt IS NOT NULL")
        .drop("user_name")
        .join(driver_signals(sections, "succeeded"), ATTEMPT_KEY, "full")
        .filter("has_failure OR NOT succeeded")
    )
    reasons = F.concat_ws(
        ",",
        *[
            F.when(F.expr(condition), reason)
            for reason, condition in _GAP_REASONS.items()
        ]
    )
    with_reasons = lookup(candidates, owners, APPLICATION_KEY, "left").select(
        *ATTEMPT_KEY, reasons.alias("reasons")
    )
    return with_reasons.filter("reasons <> ''")


def missing_logs_by_host(
    events: DataFrame, sections: DataFrame, nodes: DataFrame
) -> DataFrame:
    """Count, per host, the containers of finished attempts that are missing from the aggregated log."""
    distinct_events = materialize(
        events.select("kind", *CONTAINER_KEY, "host").distinct()
    )
    finished = (
        filter_by_kind(distinct_events, "end")
        .join(filter_by_kind(distinct_events, "exit"), ATTEMPT_KEY, "left_semi")
        .select(*ATTEMPT_KEY)
    )
    expected = lookup(
        filter_by_kind(distinct_events, "allocation"),
        finished,
        ATTEMPT_KEY,
        "left_semi",
    )
    delivered = sections.select(
        *CONTAINER_KEY, F.lit(True).alias("delivered")
    ).distinct()
    return (
        expected.join(delivered, CONTAINER_KEY, "left")
        .groupBy("host")
        .agg(
            F.count("*").alias("containers"),
            F.expr("count_if(delivered IS NULL) AS missing_logs"),
        )
        .join(nodes.select("host", "rack"), "host", "left")
        .selectExpr(
            "host",
            "rack",
            "containers",
            "missing_logs",
            "missing_logs / containers AS missing_share",
        )
    )


def rm_log_quality(
    rm_log: DataFrame, late_threshold_ms: int = 10 * MINUTE_MS
) -> DataFrame:
    """Count the duplicate, blank, undated, report-event and late-arriving rows in each log file."""
    flags = (
        rm_log.withColumn("line", strip_carriage_returns(F.col("value")))
        .withColumn("logged_at", parse_rm_time("line"))
        .select(
            "log_file",
            "line_id",
            F.expr(r"line IS NULL OR line NOT RLIKE '\\S'").alias("is_blank"),
            F.col("logged_at").isNotNull().alias("is_dated"),
            reduce(
                or_,
                [line_format.fits("line") for line_format in REPORT_FORMATS.values()],
            ).alias("is_event"),
            (
                F.col("arrived_at") - F.col("logged_at")
                > millis_to_interval(late_threshold_ms)
            ).alias("is_late"),
        )
    )
    return flags.groupBy("log_file").agg(
        F.count("*").alias("row_count"),
        (F.count("*") - F.count_distinct("line_id")).alias("repeated_rows"),
        F.count_if("is_blank").alias("blank_rows"),
        F.expr("count_if(NOT is_blank AND NOT is_dated) AS undated_rows"),
        F.count_if("is_event").alias("event_rows"),
        F.count_if("is_late").alias("late_rows"),
    )
