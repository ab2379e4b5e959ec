"""Executor problems reported in Spark driver warnings, for both successful and failed attempts."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logtriage.distributed.checkpoints import materialize
from logtriage.distributed.joins import lookup
from logtriage.distributed.ordered import running
from logtriage.distributed.totals import weighted_mode
from logtriage.formats import LOST_TASK, MEMORY_KILL
from logtriage.keys import ATTEMPT_KEY
from logtriage.operators.containers import read_driver_logs
from logtriage.operators.signals import signal_columns


def memory_limit_kills(sections: DataFrame) -> DataFrame:
    """Count containers killed for exceeding memory limits per program and limit, with exact median and max usage."""
    drivers = read_driver_logs(
        sections,
        *signal_columns("app_name"),
        MEMORY_KILL.all_in("log_text").alias("notices")
    )
    kills = materialize(
        drivers.filter("app_name IS NOT NULL")
        .select(
            *ATTEMPT_KEY,
            "app_name",
            F.posexplode("notices").alias("position", "notice")
        )
        .groupBy(*ATTEMPT_KEY, "app_name", "notice.container_no")
        .agg(F.min_by("notice", "position").alias("notice"))
        .select(*ATTEMPT_KEY, "app_name", "notice.limit_mb", "notice.used_mb")
    )
    group_cols = ["app_name", "limit_mb"]
    totals = kills.groupBy(*group_cols).agg(
        F.count("*").alias("kills"),
        F.count_distinct(*ATTEMPT_KEY).alias("attempts"),
        F.max("used_mb").alias("max_used_mb"),
    )
    histogram = kills.groupBy(*group_cols, "used_mb").count()
    cumulative = running(
        histogram, group_cols, ["used_mb"], sums={"up_to_here": F.col("count")}
    )
    return (
        lookup(cumulative, totals, group_cols)
        .filter("(kills + 1) DIV 2 BETWEEN up_to_here - count + 1 AND up_to_here")
        .selectExpr(
            *group_cols, "kills", "attempts", "used_mb AS median_used_mb", "max_used_mb"
        )
    )


def lost_tasks(sections: DataFrame) -> DataFrame:
    """Summarize lost tasks per stage.

    One task lost on many hosts suggests a data problem; many tasks lost on one host suggest a host problem.
    """
    drivers = read_driver_logs(
        sections,
        *signal_columns("succeeded"),
        LOST_TASK.all_in("log_text").alias("losses")
    )
    stage_cols = [*ATTEMPT_KEY, "succeeded", "stage"]
    per_task_or_host = (
        drivers.select(*ATTEMPT_KEY, "succeeded", F.inline("losses"))
        .groupingSets(
            [[*stage_cols, "task"], [*stage_cols, "host"]], *stage_cols, "task", "host"
        )
        .count()
    )
    return (
        per_task_or_host.groupBy(*stage_cols)
        .agg(
            F.expr("sum(count) FILTER (WHERE task IS NOT NULL) AS losses"),
            F.count("task").alias("tasks"),
            F.count("host").alias("hosts"),
            weighted_mode("task", "count").alias("worst_task"),
            F.expr("max(count) FILTER (WHERE task IS NOT NULL) AS worst_task_losses"),
        )
        .select(
            *ATTEMPT_KEY,
            "stage",
            "losses",
            "tasks",
            "hosts",
            "worst_task",
            "worst_task_losses",
            "succeeded"
        )
    )
