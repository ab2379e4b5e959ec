"""Detect anomalous log message sequences using a first-order Markov model trained on successful attempts."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logtriage.distributed.checkpoints import materialize
from logtriage.distributed.joins import lookup
from logtriage.distributed.totals import global_aggregate
from logtriage.functions.entries import entry_lines, template
from logtriage.keys import ATTEMPT_KEY, CONTAINER_KEY
from logtriage.operators.containers import select_driver_logs, read_container_logs
from logtriage.operators.signals import signal_columns


def log_anomaly_scores(sections: DataFrame) -> DataFrame:
    """Compute each log's mean and maximum surprisal over its message template transitions.

    Surprisal is the negative log probability of a transition, with Laplace (add-one) smoothing. Templates are encoded
    as 64-bit hashes, reducing each log to eight bytes per entry before the shuffle.
    """
    template_hashes = F.transform(
        entry_lines("log_text"), lambda line: F.xxhash64(template(line))
    )
    logs = materialize(
        read_container_logs(
            sections, template_hashes.alias("templates"), *signal_columns("succeeded")
        )
    )
    successful_attempts = select_driver_logs(logs, "succeeded").filter("succeeded")
    training_transitions = _extract_template_transitions(
        lookup(logs, successful_attempts, ATTEMPT_KEY, "left_semi")
    )
    model = materialize(
        training_transitions.groupBy("current", "next").agg(
            F.count("next").alias("seen")
        )
    )
    outgoing_counts = model.groupBy("current").agg(F.sum("seen").alias("departures"))
    vocab_size = global_aggregate(model, F.count_distinct("current")) + 1

    transitions = (
        _extract_template_transitions(logs)
        .filter("next IS NOT NULL")
        .groupBy(*CONTAINER_KEY, "current", "next")
        .count()
    )
    transition_stats = lookup(
        lookup(transitions, model, ["current", "next"], "left"),
        outgoing_counts,
        ["current"],
        "left",
    )
    surprisal = F.log(
        (F.coalesce("departures", F.lit(0)) + vocab_size)
        / (F.coalesce("seen", F.lit(0)) + 1)
    )
    return (
        transition_stats.withColumn("surprise", surprisal)
        .groupBy(*CONTAINER_KEY)
        .agg(
            F.sum("count").cast("int").alias("step_count"),
            F.expr("sum(count * surprise) / sum(count) AS mean_surprise"),
            F.max("surprise").alias("max_surprise"),
        )
    )


def _extract_template_transitions(logs: DataFrame) -> DataFrame:
    """Return a ``(current, next)`` template pair for each log entry. ``next`` is null for a log's last entry."""
    pairs = "transform(templates, (template, index) -> struct(template AS current, get(templates, index + 1) AS next))"
    return logs.selectExpr(*CONTAINER_KEY, f"inline({pairs})")
