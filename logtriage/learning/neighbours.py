"""Nearest-neighbour search from unlabeled to labeled failures, based on their warning and error templates."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logtriage.distributed.checkpoints import materialize
from logtriage.distributed.joins import lookup
from logtriage.distributed.similarity import find_nearest_sets
from logtriage.keys import ATTEMPT_KEY
from logtriage.operators.containers import select_driver_logs, read_container_logs
from logtriage.operators.entries import problem_lines_column, templates_per_attempt
from logtriage.operators.signals import signal_columns


def find_similar_labeled_failures(
    sections: DataFrame, labels: DataFrame, tolerance: float = 0.9
) -> DataFrame:
    """Return one row per unlabeled, unsuccessful attempt with its labeled match, or nulls if none shares a template.

    Matching is approximate: each match's similarity is at least ``tolerance`` times that of the attempt's best match.
    """
    logs = materialize(
        read_container_logs(
            sections, problem_lines_column(), *signal_columns("succeeded")
        )
    )
    unsuccessful_attempts = (
        select_driver_logs(logs, "succeeded")
        .filter("NOT succeeded")
        .select(*ATTEMPT_KEY)
    )
    failures = materialize(unsuccessful_attempts.join(labels, ATTEMPT_KEY, "left"))
    set_items = lookup(templates_per_attempt(logs), failures, ATTEMPT_KEY).select(
        F.struct(*ATTEMPT_KEY, "label").alias("set_id"), F.col("template").alias("item")
    )
    matches = find_nearest_sets(
        set_items, F.col("set_id.label").isNotNull(), tolerance
    ).selectExpr(
        *[f"set_id.{name}" for name in ATTEMPT_KEY],
        *[f"match_id.{name} AS match_{name}" for name in (*ATTEMPT_KEY, "label")],
        "similarity",
    )
    return (
        failures.filter("label IS NULL")
        .select(*ATTEMPT_KEY)
        .join(matches, ATTEMPT_KEY, "left")
    )
