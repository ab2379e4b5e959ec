"""Feature extraction for failed attempts: human-readable traits plus warning and error log templates."""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logtriage.distributed.checkpoints import materialize
from logtriage.distributed.joins import lookup
from logtriage.formats import RELAXED
from logtriage.functions import traces
from logtriage.keys import ATTEMPT_KEY
from logtriage.operators.diagnosis import (
    extract_container_signals,
    diagnose_from_signals,
)
from logtriage.operators.entries import problem_lines_column, templates_per_attempt

# Maps each trait name to a SQL expression over an attempt's signal and diagnosis columns.
_FEATURE_EXPRESSIONS = {
    "exception": "exception",
    "final exception": "am_exception",
    "root cause": "coalesce(executor_cause, master_cause)",
    "user code called": "if(executor_no IS NULL, master_callee, executor_callee)",
    "result too large": "if(result_too_large, 'true', NULL)",
}

_TEST_SPLIT_MODULUS = 5


class FailureFeatures(NamedTuple):
    """Model inputs. ``attempts`` has one row per diagnosed attempt, with ``rule_no``, ``category`` and a ``traits``
    array. ``templates`` has one row per diagnosed attempt and warning or error ``template``.
    """

    attempts: DataFrame
    templates: DataFrame


def extract_failure_features(sections: DataFrame) -> FailureFeatures:
    """Extract diagnoses, traits and templates in a single pass over the container logs."""
    signals = extract_container_signals(
        sections,
        problem_lines_column(),
        *_extract_trace_features("master"),
        *_extract_trace_features("executor"),
    )
    traits = F.array_compact(
        F.array(
            *[
                F.expr(f"concat('{name} is ', {expr})")
                for name, expr in _FEATURE_EXPRESSIONS.items()
            ]
        )
    )
    attempts = materialize(
        diagnose_from_signals(signals.drop("entry_lines")).select(
            *ATTEMPT_KEY, "rule_no", "category", traits.alias("traits")
        )
    )
    problem_lines = lookup(
        signals.filter("size(entry_lines) > 0"), attempts, ATTEMPT_KEY, "left_semi"
    )
    return FailureFeatures(
        attempts, templates_per_attempt(problem_lines).drop("entries")
    )


def with_train_test_split(attempts: DataFrame, labels: DataFrame) -> DataFrame:
    """Add ``label`` and ``subset``. Splits by application to avoid leakage between similar retries."""
    subset = (
        F.when(F.col("label").isNull(), "unlabeled")
        .when(F.col("app_id") % _TEST_SPLIT_MODULUS == 0, "test")
        .otherwise("train")
    )
    return attempts.join(labels, ATTEMPT_KEY, "left").withColumn("subset", subset)


def _extract_trace_features(prefix: str) -> list[Column]:
    """Extract stack trace features the rules ignore: the root cause, and user frames with any name or package."""
    block_col = f"{prefix}_block"
    return [
        F.try_element_at(traces.extract_cause_types(block_col), F.lit(-1)).alias(
            f"{prefix}_cause"
        ),
        F.get(traces.extract_program_frames(block_col, RELAXED), 0)["origin"].alias(
            f"{prefix}_callee"
        ),
    ]
