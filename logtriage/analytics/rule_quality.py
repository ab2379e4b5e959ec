"""Rule evaluation and change impact analysis. ``labels`` comes from ``operators.labels.attempt_labels``."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logtriage.distributed.checkpoints import materialize
from logtriage.distributed.ordered import top_rows
from logtriage.formats import FAILED_STAGE, Conventions
from logtriage.functions.ids import attempt_label
from logtriage.functions.signals import blamed_container
from logtriage.keys import ATTEMPT_KEY, CONTAINER_KEY
from logtriage.operators.containers import read_container_logs, read_driver_logs
from logtriage.operators.diagnosis import (
    VERDICT_COLUMNS,
    diagnostic_signal_columns,
    diagnose_from_signals,
    with_error_blocks,
)
from logtriage.operators.signals import signal_columns


def rule_change_impact(
    sections: DataFrame, old: Conventions, new: Conventions
) -> DataFrame:
    """Return the attempts whose verdict differs between ``old`` and ``new`` conventions, scanning the logs once."""
    signal_structs = [
        F.struct(*diagnostic_signal_columns(old)).alias("old"),
        F.struct(*diagnostic_signal_columns(new)).alias("new"),
    ]
    signals = materialize(
        read_container_logs(with_error_blocks(sections), *signal_structs)
    )
    before, after = [
        diagnose_from_signals(signals.select(*CONTAINER_KEY, f"{version}.*")).select(
            *ATTEMPT_KEY, F.struct(*VERDICT_COLUMNS).alias(version)
        )
        for version in ("old", "new")
    ]
    changed = before.join(after, ATTEMPT_KEY).filter("old <> new")
    return changed.selectExpr(
        *ATTEMPT_KEY,
        "old.category AS old_category",
        "old.rule_no AS old_rule_no",
        "new.*",
    )


def superseded_stage_failures(sections: DataFrame) -> DataFrame:
    """Return the unsuccessful attempts whose first and last failed stages differ.

    The rules use the first failed stage, which may have succeeded on retry, so these verdicts can cite the wrong line.
    """
    drivers = read_driver_logs(
        sections,
        *signal_columns("succeeded"),
        FAILED_STAGE.all_in("log_text").alias("stages"),
    )
    return (
        drivers.filter("NOT succeeded AND size(stages) > 1")
        .withColumn("failures", F.size("stages"))
        .withColumns(
            {
                "first": F.get("stages", 0),
                "last": F.get("stages", F.col("failures") - 1),
            }
        )
        .filter("first.stage <> last.stage OR first.stage_line <> last.stage_line")
        .select(
            *ATTEMPT_KEY,
            "failures",
            *[
                F.col(prefix)[field].alias(f"{prefix}_{field}")
                for prefix in ("first", "last")
                for field in ("stage", "stage_line")
            ],
            blamed_container("last.stage_message").alias("last_executor_no"),
        )
    )


def rule_label_agreement(diagnoses: DataFrame, labels: DataFrame) -> DataFrame:
    """Return the label distribution of each rule's attempts. Each window partition has at most nine rows."""
    return (
        diagnoses.join(labels, ATTEMPT_KEY)
        .groupBy("rule_no", "label", "category")
        .agg(F.count("*").alias("attempts"))
        .withColumn(
            "rule_share", F.expr("attempts / sum(attempts) OVER (PARTITION BY rule_no)")
        )
        .withColumn("agrees", F.col("label") == F.col("category"))
    )


def review_sample(
    diagnoses: DataFrame, labels: DataFrame, samples_per_rule: int = 10
) -> DataFrame:
    """Sample up to ``samples_per_rule`` unlabeled diagnoses per rule, ordering by key hash for deterministic results."""
    candidates = materialize(diagnoses.join(labels, ATTEMPT_KEY, "left_anti"))
    key_hash = F.md5(attempt_label(F.struct(*ATTEMPT_KEY)))
    sampled = top_rows(
        candidates, ["rule_no"], [key_hash, *ATTEMPT_KEY], samples_per_rule, "draw_no"
    )
    totals = candidates.groupBy("rule_no").agg(F.count("*").alias("candidates"))
    return sampled.join(totals, "rule_no").select(
        "rule_no", "draw_no", *ATTEMPT_KEY, "category", "exception", "candidates"
    )
