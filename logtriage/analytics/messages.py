"""Log message templates and their association with failure."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logtriage.distributed.checkpoints import materialize
from logtriage.distributed.joins import lookup
from logtriage.distributed.totals import global_aggregate
from logtriage.keys import ATTEMPT_KEY
from logtriage.operators.containers import select_driver_logs, read_container_logs
from logtriage.operators.entries import entry_lines_column, templates_per_attempt
from logtriage.operators.signals import signal_columns


def message_templates(sections: DataFrame) -> DataFrame:
    """Count log entries and attempts per template.

    ``failure_lift`` is the ratio of the template's smoothed frequency in failed attempts to that in successful ones.
    """
    logs = materialize(
        read_container_logs(
            sections, entry_lines_column(), *signal_columns("succeeded")
        )
    )
    outcomes = materialize(select_driver_logs(logs, "succeeded"))
    outcome_counts = global_aggregate(
        outcomes,
        F.expr(
            "struct(count_if(NOT succeeded) AS failed, count_if(succeeded) AS succeeded)"
        ),
    )
    return (
        lookup(templates_per_attempt(logs), outcomes, ATTEMPT_KEY)
        .groupBy("template")
        .agg(
            F.sum("entries").alias("entries"),
            F.expr("count_if(NOT succeeded) AS failed_attempts"),
            F.expr("count_if(succeeded) AS succeeded_attempts"),
        )
        .withColumn("total", outcome_counts)
        .withColumn(
            "failure_lift",
            F.expr(
                "((failed_attempts + 1) / (total.failed + 2)) / ((succeeded_attempts + 1) / (total.succeeded + 2))"
            ),
        )
        .drop("total")
    )
